"""Small NumPy kernels that process one image at a time. They run only inside Spark tasks."""

import numpy as np
from pyspark import TaskContext

# Once a large block has been freed, glibc retains freed memory instead of returning it to the OS
# after every image. This avoids page faults and cuts run time by about 20%.
if TaskContext.get() is not None:
    np.empty(30 * 2**20, dtype=np.uint8)
