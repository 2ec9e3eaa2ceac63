"""Square grid indexing and Z-ordering for planar coordinates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pedalpost.functions.geometry import normalize_negative_zero


def cell_index(coordinate: Column, cell_size: Column | float) -> Column:
    """Return the cell index along one axis, as a double to avoid overflow on outliers."""
    return normalize_negative_zero(F.rint(coordinate / cell_size))


def z_order(x: Column, y: Column) -> Column:
    """Return a Z-order key that tends to keep nearby points together, for coordinates in degrees."""

    def spread_bits(degrees: Column) -> Column:
        quantized = F.floor(
            (F.least(F.greatest(degrees, F.lit(-255)), F.lit(255)) + 256) * 2**22
        )
        # Parsing binary digits as base 4 inserts a zero between adjacent bits.
        return F.conv(F.bin(quantized), 4, 10).cast("bigint")

    return spread_bits(x) * 2 + spread_bits(y)
