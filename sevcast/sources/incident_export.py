"""Incident exports as CSV files and the prepared feature table.

The CSV reader takes the header names of the public export layout, reads
every column as text (no inference pass over the data) and casts declared
columns by name with ``try_cast``, so unparsable numbers become nulls
instead of failing the job. The result has the raw ``incident_records``
columns, so every job of ``plans.incidents`` applies to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sevcast.sources.tables import INCIDENT_RECORDS

# Header names of the CSV export, by raw column name.
CSV_HEADERS = {
    "record_no": "DR_NO", "date_rptd": "Date Rptd", "date_occ": "DATE OCC", "time_occ": "TIME OCC",
    "area": "AREA", "area_name": "AREA NAME", "rpt_dist_no": "Rpt Dist No", "part_1_2": "Part 1-2",
    "crm_cd": "Crm Cd", "crm_cd_desc": "Crm Cd Desc", "mocodes": "Mocodes", "vict_age": "Vict Age",
    "vict_sex": "Vict Sex", "vict_descent": "Vict Descent", "premis_cd": "Premis Cd",
    "premis_desc": "Premis Desc", "weapon_used_cd": "Weapon Used Cd", "weapon_desc": "Weapon Desc",
    "status": "Status", "status_desc": "Status Desc", "location": "LOCATION", "cross_street": "Cross Street",
    "lat": "LAT", "lon": "LON", "exported_at": "Exported At",
}


def read_incident_csv(spark: SparkSession, path: str, headers: dict = CSV_HEADERS) -> DataFrame:
    """Read a CSV export with a header into the raw incident columns, typed by name.

    Columns absent from the file come back as nulls of their declared type.
    CSV does not tell empty text from a missing value; both read as null.
    """
    text = spark.read.option("header", True).option("inferSchema", False).option("multiLine", False).csv(path)
    present = set(text.columns)
    cols = []
    for f in INCIDENT_RECORDS.fields:
        header = headers.get(f.name, f.name)
        if header in present:
            cols.append(F.col(f"`{header}`").try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return text.select(*cols)


def write_incident_csv(raw: DataFrame, path: str, headers: dict = CSV_HEADERS) -> None:
    """Write raw incident rows as a CSV export (to a new folder) with the same header names."""
    raw.select(*[F.col(c).alias(headers.get(c, c)) for c in raw.columns]) \
        .write.mode("errorifexists").option("header", True) \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)


def read_feature_table(spark: SparkSession, path: str, persist: bool = False) -> DataFrame:
    """Read a prepared feature table back (record_no, features, part_1_2)."""
    table = spark.read.parquet(path).select("record_no", "features", "part_1_2")
    return table.persist() if persist else table
