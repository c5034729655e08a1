"""Parse JSON columns exactly once per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotwatt.functions.documents import VariantDocument

PAYLOAD = VariantDocument("parsed_payload", root="$[0]", source="payload")
BODY = VariantDocument("parsed_body", root="$[0]", source="body")

SECOND_BODY = VariantDocument(BODY.name, root="$[2]")

END_SENTINEL = "end of the parsed text"


def add_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Return the same rows, blocking predicate pushdown so columns are computed before filtering.

    Catalyst pushes a filter below a projection by inlining the projection's expressions, so each
    reference to a parsed column would parse the text again. It cannot push a filter below a
    generator, and this one emits every row once.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def parse_json_document(
    df: DataFrame,
    document: VariantDocument = PAYLOAD,
    alternate_json: Column | None = None,
) -> DataFrame:
    """Add the variant column for ``document``; it is null where the text is not valid JSON.

    Spark's parser ignores trailing content after the first value. The text is therefore parsed as
    the first element of an array, and is valid only if the second element is the appended sentinel.
    Filter rows and select columns first, since neither is pushed down to the scan afterwards. A
    non-null ``alternate_json`` form of the text is parsed in the same pass, as the third element.
    """
    suffix = F.concat_ws(",", F.lit(f',{{"{END_SENTINEL}":0}}'), F.lit(alternate_json))
    wrapped_json = F.concat(F.lit("["), document.source, suffix, F.lit("]"))
    parsed = add_pushdown_barrier(
        df.withColumn(document.name, F.try_parse_json(wrapped_json))
    )
    has_sentinel = VariantDocument(document.name, root="$[1]").has(END_SENTINEL)
    return add_pushdown_barrier(
        parsed.withColumn(document.name, F.when(has_sentinel, F.col(document.name)))
    )
