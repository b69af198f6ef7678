"""Schemas for the land register's tables, and column groups shared across jobs."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
BYTES = BinaryType()
TIMESTAMP = TimestampNTZType()

GEOMETRY = "wkb_geometry"

# Composite key of the nightly unit layer; the opaque cff flag splits a unit into separate rows.
UNIT_KEY = ["unit_id", "cff"]
# Metrics stored with dissolved layers to avoid recomputing them for large geometries. They are not published.
MEASURES = ["exact_acres", "closed_acres", "vertices"]
# The natural key (name, manager, access type) that the registry maps to a stable id.
NATURAL_KEY = ["park_name", "manager_id", "access_typ"]

# Metric columns of the statistics history, in table order.
TOTAL_METRICS = [
    "total_acres",
    "agency_count",
    "holding_count",
    "unit_count",
    "su_nma_count",
    "holding_verts",
    "unit_verts",
    "su_nma_verts",
]
ACCESS_METRICS = ["open_access", "restricted_access", "closed_access", "unknown_access"]
LEVEL_METRICS = [
    "federal_acres",
    "state_acres",
    "county_acres",
    "city_acres",
    "specialdistrict_acres",
    "nonprofit_acres",
    "private_acres",
]
AGENCY_METRICS = [
    "usfs_acres",
    "blm_acres",
    "nps_acres",
    "cdpr_acres",
    "cdfw_acres",
    "slc_acres",
    "usfws_acres",
]
METRICS = TOTAL_METRICS + ACCESS_METRICS + LEVEL_METRICS + AGENCY_METRICS


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


HOLDING = _schema(holding_id=BIGINT, unit_id=BIGINT, cff=INT, wkb_geometry=BYTES)
LAND_UNIT = _schema(
    unit_id=BIGINT,
    sub_name=TEXT,
    access_typ=TEXT,
    agncy_id=BIGINT,
    mng_ag_id=BIGINT,
    park_url=TEXT,
    county=TEXT,
    own_type=TEXT,
    p_des_tp=TEXT,
    label_name=TEXT,
)
AGENCY = _schema(
    agncy_id=BIGINT,
    agncy_name=TEXT,
    agncy_lev=TEXT,
    agncy_typ=TEXT,
    layer=TEXT,
    agncy_web=TEXT,
    gap_ag_cod=TEXT,
    gap_ag_nam=TEXT,
    gap_ag_typ=TEXT,
    agncy_uid=TEXT,
)
REGISTRY = _schema(
    suid_nma=BIGINT, park_name=TEXT, manager_id=BIGINT, access_typ=TEXT, su_status=TEXT
)
PARK_LABEL = _schema(sub_name=TEXT, label_name=TEXT)
STATS_HISTORY = _schema(stats_date=TIMESTAMP, **dict.fromkeys(METRICS, BIGINT))
HOLDING_EDIT = _schema(
    edit_id=BIGINT,
    holding_id=BIGINT,
    op=TEXT,
    unit_id=BIGINT,
    cff=INT,
    wkb_geometry=BYTES,
    edited_at=TIMESTAMP,
    received_at=TIMESTAMP,
)
SHAPEFILE_DELIVERY = _schema(
    delivery_id=BIGINT,
    agncy_id=BIGINT,
    file_name=TEXT,
    shp=BYTES,
    shx=BYTES,
    dbf=BYTES,
    prj=TEXT,
    received_at=TIMESTAMP,
)
# The attributes that are read from a delivered Shapefile.
DELIVERED_FIELDS = _schema(unit_id=BIGINT, cff=INT, park_name=TEXT, acq_date=DateType())

MASTER_TABLES = {
    "holding": HOLDING,
    "land_unit": LAND_UNIT,
    "agency": AGENCY,
    "registry": REGISTRY,
    "park_label": PARK_LABEL,
}
TABLES = {
    **MASTER_TABLES,
    "stats_history": STATS_HISTORY,
    "holding_edit": HOLDING_EDIT,
    "shapefile_delivery": SHAPEFILE_DELIVERY,
}
