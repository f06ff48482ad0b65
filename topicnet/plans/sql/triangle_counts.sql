SELECT id, triangles FROM tcnt
