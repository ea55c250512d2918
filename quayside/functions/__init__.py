"""Column expressions: parsing, durations, decoding, weights and calendar parts.

Every helper returns a Spark Column built from built-in functions, so it runs
inside whole-stage code generation with no Python on the executors.
"""

from quayside.functions.parsing import (
    parse_decimal_comma,
    parse_lenient_int,
    parse_timestamp,
)

__all__ = ["parse_decimal_comma", "parse_lenient_int", "parse_timestamp"]
