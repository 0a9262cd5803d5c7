import os

# The brute-force checks call NumPy while other threads run, which can deadlock OpenBLAS's thread pool.
os.environ.setdefault("OPENBLAS_NUM_THREADS", "1")
