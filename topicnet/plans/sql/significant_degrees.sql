SELECT d.id, v.topic, d.degree FROM sdeg d JOIN v USING (id)
