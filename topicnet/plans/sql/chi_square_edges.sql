SELECT src, dst, cnt, chi_sq FROM sc
