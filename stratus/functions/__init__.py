"""Column expressions: calendar keys, exact decimal arithmetic, geometry, kernels.

Every helper returns a ``Column`` built from ``pyspark.sql.functions``, so it
stays inside whole-stage code generation; none of them runs Python per row.
"""
