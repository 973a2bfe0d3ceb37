"""Column expressions: every function maps Columns to a Column and stays JVM-side."""

from omniscore.functions.counts import (
    clean_count,
    decimal_number,
    is_clean_count,
    last_element,
    lenient_double,
    strict_double,
)
from omniscore.functions.scores import (
    capped_ratio,
    download_scale,
    encode_score,
    minmax_scale,
    primary_type,
)
from omniscore.functions.tokens import domain_count, domain_name

__all__ = [
    "capped_ratio",
    "clean_count",
    "decimal_number",
    "domain_count",
    "domain_name",
    "download_scale",
    "encode_score",
    "is_clean_count",
    "last_element",
    "lenient_double",
    "minmax_scale",
    "primary_type",
    "strict_double",
]
