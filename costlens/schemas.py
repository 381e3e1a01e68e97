"""Column definitions of every layer.

Column names and label values are the interface shared with the serving
database and its dashboard, including the spelling ``StatusRecourse`` and the
Portuguese labels: ``Ativo``/``Inativo`` (active/inactive) and
``Subindo``/``Descendo``/``Estável`` (rising/falling/stable).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Status labels of a resource name.
ACTIVE = "Ativo"
INACTIVE = "Inativo"

# Cost trend labels: rising, falling, stable.
RISING = "Subindo"
FALLING = "Descendo"
STABLE = "Estável"

# The five fields of one cost message, as published on the topic and landed.
MESSAGE_COLUMNS = ["PreTaxCost", "UsageDate", "ResourceGroup", "ResourceId", "Currency"]

MESSAGE = T.StructType(
    [
        T.StructField("PreTaxCost", T.DoubleType()),
        T.StructField("UsageDate", T.StringType()),
        T.StructField("ResourceGroup", T.StringType()),
        T.StructField("ResourceId", T.StringType()),
        T.StructField("Currency", T.StringType()),
    ]
)

BRONZE = T.StructType(MESSAGE.fields + [T.StructField("data_ref", T.StringType())])
BRONZE_COLUMNS = BRONZE.names

ARCHIVE = T.StructType(
    [
        T.StructField("_id", T.StructType([T.StructField("$oid", T.StringType())])),
        T.StructField("PreTaxCost", T.DoubleType()),
        T.StructField("UsageDate", T.LongType()),
        T.StructField("ResourceGroup", T.StringType()),
        T.StructField("ResourceId", T.StringType()),
        T.StructField("Currency", T.StringType()),
    ]
)

SILVER = T.StructType(
    [
        T.StructField("SubscriptionId", T.StringType()),
        T.StructField("ResourceGroup", T.StringType()),
        T.StructField("Provider", T.StringType()),
        T.StructField("ResourceName", T.StringType()),
        T.StructField("StatusRecourse", T.StringType()),
        T.StructField("PreTaxCost", T.DoubleType()),
        T.StructField("Pct_Change", T.DoubleType()),
        T.StructField("Currency", T.StringType()),
        T.StructField("UsageDate", T.TimestampType()),
        T.StructField("data_ref", T.DateType()),
    ]
)

_GOLD_EXTRA = [
    T.StructField("TendenciaCusto", T.StringType()),
    T.StructField("UsageDate_num", T.LongType()),
    T.StructField("PrevisaoProxima", T.DoubleType()),
]
GOLD = T.StructType(
    [SILVER["ResourceName"]] + [f for f in SILVER.fields if f.name != "ResourceName"] + _GOLD_EXTRA
)

RESOURCES = T.StructType(
    [
        T.StructField("Id", T.LongType()),
        T.StructField("ResourceName", T.StringType()),
        T.StructField("SubscriptionId", T.StringType()),
        T.StructField("ResourceGroup", T.StringType()),
        T.StructField("Provider", T.StringType()),
        T.StructField("StatusRecourse", T.StringType()),
        T.StructField("Currency", T.StringType()),
        T.StructField("TendenciaCusto", T.StringType()),
    ]
)

COSTRESOURCES = T.StructType(
    [
        T.StructField("Id", T.LongType()),
        T.StructField("PreTaxCost", T.DoubleType()),
        T.StructField("Pct_Change", T.DoubleType()),
        T.StructField("PrevisaoProxima", T.DoubleType()),
        T.StructField("UsageDate", T.TimestampType()),
    ]
)

LAYERS = {
    "message": MESSAGE,
    "bronze": BRONZE,
    "silver": SILVER,
    "gold": GOLD,
    "resources": RESOURCES,
    "costresources": COSTRESOURCES,
}


def conform(df: DataFrame, layer: str) -> DataFrame:
    """Select and order a layer's columns, casting each to its declared type."""
    schema = LAYERS[layer]
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
