"""Text column expressions.

Everything that Spark can express natively stays a built-in expression so it
runs inside whole-stage code generation.  Two things Spark lacks are done in
Arrow UDFs: Unicode NFKC normalisation and walking the string
leaves of nested JSON.  Both UDFs only receive the rows that need them (the
others are passed as null), so plain-ASCII text and non-JSON text never leave
the JVM.  NFKC can also run in the JVM through the ICU library bundled with
Spark, when the session sets ``spark.mindlake.textNormalizer=icu``.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# White space exactly as Python's str.strip() sees it (checked over every code
# point): Java's \s, the Unicode separators \p{Z}, \x1c-\x1f and \x85.
UNICODE_SPACE = r"[\s\p{Z}\x1c-\x1f\x85]"
_ASCII_ONLY = r"^[\x00-\x7F]*$"

# ICU (bundled with Spark) can normalise in the JVM: compose(text, compat=true) is
# NFKC.  Chosen with the session setting below; the default is the Arrow UDF,
# which is exactly Python's unicodedata.
_ICU_NORMALIZER = "com.ibm.icu.text.Normalizer"
NORMALIZER_SETTING = "spark.mindlake.textNormalizer"
_icu_state: dict[str, bool] = {}

#: Values that a worker holds as Python strings at a time.
_AT_ONCE = 256


def _each(values: pa.Array, change: Callable[[str | None], str | None]) -> pa.Array:
    """``change`` of every value, few at a time, so memory does not grow with the batch."""
    parts = [pa.array(map(change, values.slice(at, _AT_ONCE).to_pylist()), pa.string())
             for at in range(0, len(values), _AT_ONCE)]
    return pa.concat_arrays(parts) if parts else pa.array([], pa.string())


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_value(value):
    """Python-side form of :func:`normalize_text` for parameters."""
    if value is None:
        return None
    return unicodedata.normalize("NFKC", value.strip().lower())


@F.arrow_udf(StringType())
def _nfkc_lower(values: pa.Array) -> pa.Array:
    return _each(values, normalize_value)


# Marked so that the optimizer does not copy the call into filters below a deduplication,
# where it would run a second time over all raw rows.
_nfkc_lower_udf = _nfkc_lower.asNondeterministic()


def _icu_available() -> bool:
    """Whether NFKC should run through ICU in the JVM.

    True when the active session sets ``spark.mindlake.textNormalizer=icu``
    and ICU is on the class path (Spark 4 bundles it).
    """
    if "ok" in _icu_state:
        return _icu_state["ok"]
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    if spark is None or spark.conf.get(NORMALIZER_SETTING, "python") != "icu":
        return False
    try:
        spark.sparkContext._jvm.java.lang.Class.forName(_ICU_NORMALIZER)
        return True
    except Exception:
        return False


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (the same set as Python's ``str.strip``)."""
    return F.regexp_replace(_col(c), f"^{UNICODE_SPACE}+|{UNICODE_SPACE}+$", "")


def normalize_text(c: Column | str, null_as: str | None = None) -> Column:
    """Strip white space, lower-case, then NFKC-normalise, in that order.

    Because NFKC comes last, a trademark sign becomes upper-case ``TM``.  Null
    stays null unless ``null_as`` is given (papers use ``""``).  ASCII-only
    values are handled natively (NFKC leaves them unchanged); only the others
    are sent, as Arrow batches, to Python's ``unicodedata`` (or to ICU in the
    JVM when the session asks for it).
    """
    c = _col(c)
    lowered = F.lower(strip_space(c))
    is_ascii = c.rlike(_ASCII_ONLY)
    if _icu_available():
        nfkc = F.java_method(F.lit(_ICU_NORMALIZER), F.lit("compose"), lowered, F.lit(True))
        out = F.when(c.isNull(), F.lit(None).cast("string")).when(is_ascii, lowered).otherwise(nfkc)
    else:
        out = F.coalesce(F.when(is_ascii, lowered), _nfkc_lower_udf(F.when(~is_ascii, c)))
    if null_as is not None:
        out = F.coalesce(out, F.lit(null_as))
    return out


def _string_leaves(node, out: list) -> None:
    if isinstance(node, str):
        out.append(node)
    elif isinstance(node, list):
        for item in node:
            _string_leaves(item, out)
    elif isinstance(node, dict):
        for item in node.values():
            _string_leaves(item, out)


def flatten_json_text(value):
    """String leaves of a JSON array or object, depth-first, joined by spaces.

    Text that is not a JSON array or object (including text that merely starts
    with a bracket) is returned unchanged.
    """
    if value is None:
        return None
    try:
        parsed = json.loads(value)
    except (ValueError, RecursionError):
        return value
    if not isinstance(parsed, (list, dict)):
        return value
    leaves: list = []
    _string_leaves(parsed, leaves)
    # JSON may escape half of a surrogate pair, which no encoding can hold.
    return " ".join(leaves).encode("utf-16", "surrogatepass").decode("utf-16", "replace")


@F.arrow_udf(StringType())
def _flatten_udf(values: pa.Array) -> pa.Array:
    return _each(values, flatten_json_text)


def flatten_text(c: Column | str) -> Column:
    """Plain text of a value that may hold a nested JSON list or object.

    Only values whose first non-blank character is ``[`` or ``{`` are sent to
    the Python walker (others are passed to it as null and returned as they
    are).
    """
    c = _col(c)
    maybe_json = F.ltrim(c).rlike(r"^\s*[\[{]")
    return F.coalesce(F.when(maybe_json, _flatten_udf(F.when(maybe_json, c))), c)


def with_flattened(df, src: str, out: str):
    """``df`` plus column ``out`` = :func:`flatten_text` of ``src``, in its own projection.

    Later expressions that use the flattened text several times then read a
    column instead of repeating the work.
    """
    return df.withColumn(out, flatten_text(src))


def normalize_label(c: Column | str) -> Column:
    """Partition labels: trimmed and lower-cased."""
    return F.lower(F.trim(_col(c)))


def percent_decode(c: Column | str, times: int = 1) -> Column:
    """Percent-decode ``times`` times, leaving ``+`` as a plus sign.

    A value that cannot be decoded stays as it was before that pass.
    """
    c = _col(c)
    for _ in range(times):
        c = F.coalesce(F.try_url_decode(F.replace(c, F.lit("+"), F.lit("%2B"))), c)
    return c


# Accepted day/month/year layouts for survey dates, tried in this order:
# month/day/year, day/month/year, year-month-day.
DATE_LAYOUTS = (
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "M/d/yyyy"),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "d/M/yyyy"),
    (r"^\d{4}-\d{1,2}-\d{1,2}$", "yyyy-M-d"),
)


def parse_flexible_date(c: Column | str) -> Column:
    """First layout of ``DATE_LAYOUTS`` that names a real calendar date."""
    c = F.trim(_col(c))
    return F.coalesce(*[F.when(c.rlike(shape), F.try_to_date(c, fmt)) for shape, fmt in DATE_LAYOUTS])


def standardize_date(c: Column | str) -> Column:
    """A date in any accepted layout rewritten as ``dd/MM/yyyy`` text, else null."""
    return F.date_format(parse_flexible_date(c), "dd/MM/yyyy")


def year_prefix(c: Column | str) -> Column:
    """The first four characters as an integer year, null unless all digits."""
    head = F.substring(_col(c), 1, 4)
    return F.when(head.rlike(r"^[0-9]{4}$"), head.cast("int"))


def join_values(c: Column | str, sep: str = ", ") -> Column:
    """Array elements joined with ``sep``; a null array gives ``""``."""
    return F.coalesce(F.concat_ws(sep, _col(c)), F.lit(""))


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of each space-separated word."""
    return F.initcap(_col(c))
