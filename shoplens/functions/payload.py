"""Flattening of the clickstream's JSON payload.

The payload is parsed once per row into a ``VARIANT`` and every field is read
from that value. It is parsed as the only element of a list, since the parser
would otherwise accept anything after a complete value. A closing bracket could
end that list early, so payloads with one must also parse inside an object.
Money is read through the variant, never through a double, so values with many
digits keep their cents. Missing paths, malformed JSON and values that do not
convert give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text fields pulled from the payload: output column -> JSON path.
TEXT_FIELDS = {
    "device_os": "$.device.os",
    "app_version": "$.device.app_version",
    "page_url": "$.page.url",
    "experiment_bucket": "$.experiment.bucket",
}
COMMERCE_VALUE_PATH = "$.commerce.value"
COMMERCE_TYPE = "decimal(18,2)"


def lenient_decimal(variant_col: Column, path: str, dtype: str = COMMERCE_TYPE) -> Column:
    """A JSON number or numeric text as a decimal; NULL when missing, non-numeric or too large."""
    as_text = F.try_variant_get(variant_col, path, "string")
    # Text goes through a wide decimal first so it rounds half up at the target scale.
    value = F.coalesce(
        F.try_variant_get(variant_col, path, dtype),
        as_text.try_cast("decimal(38,10)").try_cast(dtype),
    )
    return F.when(~as_text.isin("true", "false"), value)  # a JSON boolean would convert to 1 or 0


def _inside(path: str) -> str:
    """The path of a payload field within the list around it."""
    return "$[0]" + path.removeprefix("$")


def flatten_payload(df: DataFrame, payload_col: str = "event_payload",
                    fields: tuple[str, ...] = tuple(TEXT_FIELDS), with_value: bool = True,
                    with_flag: bool = True, drop_payload: bool = True) -> DataFrame:
    """Add the payload fields as typed columns.

    ``payload_ok`` is true when the payload is non-NULL, valid JSON; when it is
    false every extracted field is NULL.
    """
    parsed = "__payload_variant"
    # JSON may repeat a key; the last one counts.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    listed = F.try_parse_json(F.concat(F.lit("["), F.col(payload_col), F.lit("]")))
    alone = (F.try_variant_get(listed, "$[0]", "variant").isNotNull()
             & F.try_variant_get(listed, "$[1]", "variant").isNull())
    inside = F.try_parse_json(F.concat(F.lit('{"p":'), F.col(payload_col), F.lit("}")))
    alone &= F.when(F.contains(F.col(payload_col), F.lit("]")), inside.isNotNull()).otherwise(True)
    out = df.withColumn(parsed, F.when(alone, listed))
    new_cols = {name: F.try_variant_get(F.col(parsed), _inside(TEXT_FIELDS[name]), "string") for name in fields}
    if with_value:
        new_cols["commerce_value"] = lenient_decimal(F.col(parsed), _inside(COMMERCE_VALUE_PATH))
    if with_flag:
        new_cols["payload_ok"] = F.col(parsed).isNotNull()
    out = out.withColumns(new_cols).drop(parsed)
    return out.drop(payload_col) if drop_payload else out
