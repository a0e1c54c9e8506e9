"""The audit of stored tables: rows worked out by hand, and bounded tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from lessonbook.operators import constraints
from tests.builders import TS, table

DAY = TS.date()


def stored(spark, **rows):
    return {name: table(spark, name, rows.get(name, [])) for name in constraints.NOT_NULL}


def test_broken_keys_and_references_are_reported(spark):
    lesson = {"date": DAY, "status": "present", "tipo": "regular"}
    plan = {"nome": "A", "tipo": "fixo"}
    tables = stored(
        spark,
        users=[{"id": 1, "nome": "A", "email": "a@studio.example", "role": "gestor"},
               {"id": 2, "nome": "B", "email": "a@studio.example", "role": "gestor"},
               {"id": 2, "nome": "C", "email": "c@studio.example", "role": "gestor"}],
        patients=[{"id": 5, "profissional_id": 1, **plan}, {"id": 6, "profissional_id": 9, **plan}],
        attendance=[{"id": 1, "patient_id": 5, **lesson}, {"id": 2, "patient_id": 5, **lesson},
                    {"id": 3, "patient_id": 7, "makeup_origin_id": 1, **lesson},
                    {"id": 4, "makeup_origin_id": 8, **lesson}, {"id": 5, **lesson}])
    found = constraints.constraint_violations(*tables.values()).where("rule not in ('not_null', 'check')")
    assert sorted(map(tuple, found.collect())) == [
        ("attendance", 1, "unique", "patient_id,date,tipo"), ("attendance", 2, "unique", "patient_id,date,tipo"),
        ("attendance", 3, "foreign_key", "patient_id"), ("attendance", 4, "foreign_key", "makeup_origin_id"),
        ("patients", 6, "foreign_key", "profissional_id"), ("users", 1, "unique", "email"),
        ("users", 2, "duplicate_key", "id"), ("users", 2, "unique", "email")]


def test_a_task_counts_a_bounded_number_of_keys(spark):
    tables = stored(spark)
    ids = spark.range(20_000).select("id")
    tables["evolutions"] = ids.select(*[
        (F.col("id") if f.name == "id" else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in tables["evolutions"].schema.fields])
    counted = constraints.count_keys(tables, keys_per_task=2_000)
    held = [r["count"] for r in counted.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(held) == 20_000 and max(held) < 3_000
