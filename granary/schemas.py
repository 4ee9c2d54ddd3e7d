"""Declared schemas of the warehouse edges.

Snapshot files carry 29 business columns; landing adds two audit columns.  The
character limits are those the raw applications table declares.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 29 business columns of an application snapshot, in table order, with
# their declared character limits (None for non-text columns).
APPLICATION_COLUMNS: list[tuple[str, T.DataType, int | None]] = [
    ("name", T.StringType(), 2000),
    ("contest", T.StringType(), 50),
    ("year", T.LongType(), None),
    ("direction", T.StringType(), 250),
    ("date_req", T.DateType(), None),
    ("region", T.StringType(), 50),
    ("org", T.StringType(), 500),
    ("inn", T.StringType(), 20),
    ("ogrn", T.StringType(), 20),
    ("implem_start", T.DateType(), None),
    ("implem_end", T.DateType(), None),
    ("winner", T.BooleanType(), None),
    ("rate", T.DecimalType(5, 2), None),
    ("money_req_grant", T.DecimalType(15, 2), None),
    ("cofunding", T.DecimalType(15, 2), None),
    ("total_money", T.DecimalType(15, 2), None),
    ("description", T.StringType(), 5000),
    ("goal", T.StringType(), 3000),
    ("tasks", T.StringType(), 8000),
    ("soc_signif", T.StringType(), 5000),
    ("pj_geo", T.StringType(), 2000),
    ("target_groups", T.StringType(), 8000),
    ("address", T.StringType(), 250),
    ("web_site", T.StringType(), 1000),
    ("req_num", T.StringType(), 50),
    ("link", T.StringType(), 250),
    ("okato", T.StringType(), 8),
    ("oktmo", T.StringType(), 8),
    ("level", T.StringType(), 50),
]

BUSINESS_COLUMNS = [name for name, _, _ in APPLICATION_COLUMNS]
LENGTH_LIMITS = {name: limit for name, _, limit in APPLICATION_COLUMNS if limit}

# Columns a snapshot file row carries besides the business columns.
FILE_COLUMNS = ["source_file", "file_time"]
# Audit columns every landed and derived table carries.
AUDIT_COLUMNS = ["record_source", "load_datetime"]

SNAPSHOT_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t, _ in APPLICATION_COLUMNS]
)
SNAPSHOT_FILE_SCHEMA = T.StructType(
    SNAPSHOT_SCHEMA.fields
    + [
        T.StructField("source_file", T.StringType(), False),
        T.StructField("file_time", T.TimestampNTZType(), False),
    ]
)
RAW_APPLICATIONS_SCHEMA = T.StructType(
    SNAPSHOT_SCHEMA.fields
    + [
        T.StructField("record_source", T.StringType(), False),
        T.StructField("load_datetime", T.TimestampNTZType(), False),
    ]
)

LOOKUP_LOG_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("old_inn", T.StringType(), True),
        T.StructField("old_ogrn", T.StringType(), True),
        T.StructField("resolved_inn", T.StringType(), True),
        T.StructField("resolved_ogrn", T.StringType(), True),
        T.StructField("organizations_count", T.IntegerType(), False),
        T.StructField("response", T.StringType(), True),
        T.StructField("status", T.StringType(), False),
        T.StructField("error", T.StringType(), True),
        T.StructField("record_source", T.StringType(), False),
        T.StructField("load_datetime", T.TimestampNTZType(), False),
    ]
)

# The parts of a registry candidate that the warehouse reads.
ADDRESS_DATA = T.StructType(
    [
        T.StructField(f, T.StringType(), True)
        for f in [
            "region_with_type",
            "city_type_full",
            "settlement_type_full",
            "city_with_type",
            "settlement_with_type",
            "street_with_type",
            "house_type",
            "house",
        ]
    ]
)
CANDIDATE_DATA = T.StructType(
    [
        T.StructField("inn", T.StringType(), True),
        T.StructField("ogrn", T.StringType(), True),
        T.StructField(
            "name",
            T.StructType(
                [
                    T.StructField("short_with_opf", T.StringType(), True),
                    T.StructField("full_with_opf", T.StringType(), True),
                ]
            ),
            True,
        ),
        T.StructField(
            "address",
            T.StructType([T.StructField("data", ADDRESS_DATA, True)]),
            True,
        ),
    ]
)
REPLY_SCHEMA = T.ArrayType(
    T.StructType([T.StructField("data", CANDIDATE_DATA, True)]), True
)

LABEL_FILE_COLUMNS = ["target_group_id", "target_groups", "labels"]
REQUIRED_LABEL_COLUMNS = ["target_groups", "labels"]

# Fixed timestamp that marks an open validity period.
OPEN_END = "9999-12-31 23:59:59"
