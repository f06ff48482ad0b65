SELECT d.id, v.topic, d.degree FROM deg d JOIN v USING (id) WHERE d.degree > 2000
