SELECT id, degree, triangles, coefficient::DOUBLE AS coefficient FROM clu
