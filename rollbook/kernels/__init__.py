"""Python kernels that process Arrow batches on executors.

These modules import nothing from the rest of the package and are pickled by value with each job,
so executors need NumPy and PyArrow but do not need this library installed.
"""

from pyspark import cloudpickle

from rollbook.kernels import block_products, local_components, scoring

for _module in (
    block_products,
    local_components,
    scoring,
):
    cloudpickle.register_pickle_by_value(_module)
