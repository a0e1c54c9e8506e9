"""Plan pricing.

The current rule, per plan type (compared exactly, case-sensitive):

* ``experimental`` (free trial): fee, percent, base and earning are 0; no override.
* ``convenio`` (paid per lesson): base 0; the earning per lesson is the
  override ``ganho_fixo``, or 0 without one.
* anything else, ``fixo`` included: ``base = valor * porcentagem / 100`` and the
  earning is the override when set (0 is a real override), else ``base * 0.85``
  from the unrounded base.

The older rule, which some stored rows still follow, earns ``valor - base``.
Arithmetic is in doubles, rounded to cents once at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessonbook.functions.money import cents
from lessonbook.sources.schemas import MONEY, PERCENT

TRIAL = "experimental"
PER_LESSON = "convenio"
NET_SHARE = 0.85


def _raw_base(valor: Column, porcentagem: Column) -> Column:
    return valor.cast("double") * porcentagem.cast("double") / 100


def priced_columns(tipo: Column, valor: Column, porcentagem: Column, ganho_fixo: Column) -> dict[str, Column]:
    """valor, porcentagem, base, ganho and ganho_fixo under the current rule."""
    trial = tipo == F.lit(TRIAL)
    per_lesson = tipo == F.lit(PER_LESSON)
    trial = F.coalesce(trial, F.lit(False))
    per_lesson = F.coalesce(per_lesson, F.lit(False))
    base = _raw_base(valor, porcentagem)
    zero = F.lit(0).cast(MONEY)
    return {
        "valor": F.when(trial, zero).otherwise(valor.cast(MONEY)),
        "porcentagem": F.when(trial, F.lit(0).cast(PERCENT)).otherwise(porcentagem.cast(PERCENT)),
        "base": F.when(trial | per_lesson, zero).otherwise(cents(base)),
        "ganho": F.when(trial, zero)
        .when(per_lesson, F.coalesce(ganho_fixo.cast(MONEY), zero))
        .when(ganho_fixo.isNotNull(), ganho_fixo.cast(MONEY))
        .otherwise(cents(base * NET_SHARE)),
        "ganho_fixo": F.when(trial, F.lit(None).cast(MONEY)).otherwise(ganho_fixo.cast(MONEY)),
    }


def price_plans(patients: DataFrame) -> DataFrame:
    """Reprice every patient by the current rule: id, tipo and the five amounts."""
    priced = priced_columns(F.col("tipo"), F.col("valor"), F.col("porcentagem"), F.col("ganho_fixo"))
    return patients.select("id", "tipo", *[c.alias(n) for n, c in priced.items()])


def _older_rule(valor: Column, porcentagem: Column) -> dict[str, Column]:
    """base and ganho under the older rule."""
    base = _raw_base(valor, porcentagem)
    return {"base": cents(base), "ganho": cents(valor.cast("double") - base)}


def price_plans_legacy(patients: DataFrame) -> DataFrame:
    """Reprice every patient by the older rule: base as above, earning = fee - base."""
    priced = _older_rule(F.col("valor"), F.col("porcentagem"))
    return patients.select("id", *[c.alias(n) for n, c in priced.items()])


def pricing_rule_audit(patients: DataFrame) -> DataFrame:
    """Patients whose stored base or earning departs from the current rule, and by how much.

    ``rule`` is ``legacy`` when both stored amounts are those of the older
    rule, else ``other``. Stored prices are only read.
    """
    now = priced_columns(F.col("tipo"), F.col("valor"), F.col("porcentagem"), F.col("ganho_fixo"))
    older = _older_rule(F.col("valor"), F.col("porcentagem"))
    both_older = (F.col("base") == older["base"]) & (F.col("ganho") == older["ganho"])
    audited = patients.select(
        "id", "tipo", F.when(both_older, "legacy").otherwise("other").alias("rule"), "base", "ganho",
        now["base"].alias("current_base"), now["ganho"].alias("current_ganho"))
    departs = ~(F.col("base").eqNullSafe(F.col("current_base")) & F.col("ganho").eqNullSafe(F.col("current_ganho")))
    return audited.where(departs).withColumn(
        "difference", (F.col("ganho") - F.col("current_ganho")).cast("decimal(11,2)"))
