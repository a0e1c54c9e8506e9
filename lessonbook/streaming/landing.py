"""Landing of API write requests as they arrive: a typed table per area, unreadable requests set aside.

A micro-batch writes its rows to a folder of its own number in every table. When a
stopped query repeats a micro-batch, that folder is replaced, so each request is in
exactly one table, once. Nothing is validated here: a landed body is one JSON
object, and a value that does not fit the type of its field is null.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lessonbook.functions import body as B
from lessonbook.sources import schemas
from lessonbook.sources.tables import table_path
from lessonbook.streaming.checkin_stream import StreamFolders, as_glob, follow

WRITES = ["POST", "PUT", "DELETE"]
REQUEST = "source string, seq long, ts timestamp, user_id long, method string, path string, area string"
STAFF = {"nome": "string", "email": "string", "role": "string"}
#: Body fields of each area with their types; a field of an inner object is named by its path.
AREAS = {
    "patients": {
        "nome": "string", "tipo": "string", "profissional": "long", "profissional_id": "long", "dias": "array<string>",
        "horarios": "map<string,string>", "valor": "decimal(10,2)", "porcentagem": "decimal(5,2)",
        "ganho_fixo": "decimal(10,2)", "data_inicio": "date", "data_fim": "date"},
    "attendance": {
        "date": "date", "status": "string", "notes": "string", "patient_ids": "array<long>", "valor": "decimal(10,2)",
        "makeupId": "long", "presentPatientId": "long", "presentDate": "date", "existingAttendanceId": "long"},
    "evolution": {"date": "timestamp_ntz", "eva": "int", "exercises": "map<string,array<string>>", "notes": "string"},
    "biometric": {"patientId": "long", "credential.id": "string", "deviceName": "string"},
    "users": STAFF,
    "auth": STAFF,
}
#: Tables beside those of the areas: requests to any other area, and those set aside. Both keep the text of the body.
OTHER, REJECTED = "other_areas", "rejected"


def _schema(table: str) -> str:
    fields = AREAS.get(table, {"body": "string"})
    return ", ".join([REQUEST, *[f"{name.replace('.', '_')} {kind}" for name, kind in fields.items()]])


def sort_requests(log: DataFrame) -> DataFrame:
    """The write requests with their ``area`` and the name of the ``table`` that they belong to."""
    writes = B.admit_repeated_keys(log).where(F.col("method").isin(WRITES))
    area = F.when(F.col("path").startswith("/api/"), F.regexp_extract("path", "^/api/([^/?]*)", 1))
    readable = (F.col("method") == "DELETE") | B.parse(F.col("body")).isNotNull()
    return writes.withColumn("area", area).withColumn(
        "table", F.when(F.col("area").isNull() | ~readable, F.lit(REJECTED))
        .when(F.col("area").isin(*AREAS), F.col("area")).otherwise(F.lit(OTHER)))


def typed_requests(requests: DataFrame, table: str) -> DataFrame:
    """The requests of one table with the typed fields of their bodies."""
    kept = [part.split()[0] for part in REQUEST.split(", ")]
    rows = requests.where(F.col("table") == table)
    if table not in AREAS:
        return rows.select(*kept, "body")
    return rows.withColumn("doc", B.parse(F.col("body"))).select(*kept, *[
        F.try_variant_get("doc", f"$.{name}", kind).alias(name.replace(".", "_")) for name, kind in AREAS[table].items()])


def start_landing(spark: SparkSession, location: str, folders: StreamFolders, sources: list[str],
                  max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Follow the request logs named by ``sources`` under ``location``."""
    def arriving(name: str) -> DataFrame:
        reader = spark.readStream.schema(schemas.ALL[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.parquet(as_glob(table_path(location, name))).withColumn("source", F.lit(name))

    def land(batch: DataFrame, number: int) -> None:
        requests = sort_requests(batch).persist()
        for table in [*AREAS, OTHER, REJECTED]:
            typed_requests(requests, table).withColumn("batch", F.lit(number)).write.partitionBy("batch").option(
                "partitionOverwriteMode", "dynamic").mode("overwrite").parquet(folders.table(table))
        requests.unpersist()

    return follow(folders, "landing", reduce(DataFrame.unionByName, map(arriving, sources)), available_now, land)


def landed(spark: SparkSession, folders: StreamFolders, table: str) -> DataFrame:
    """One of the tables as it stands."""
    return spark.read.schema(_schema(table)).parquet(folders.table(table))


def landing_outcomes(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Every request so far, and whether it landed or was rejected."""
    return reduce(DataFrame.unionByName, [
        landed(spark, folders, table).select(
            "source", "seq", "area", "method", F.lit("rejected" if table == REJECTED else "landed").alias("outcome"))
        for table in [*AREAS, OTHER, REJECTED]])
