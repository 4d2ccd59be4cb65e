"""What policy terms, consultations and claims say about the same insured person.

Terms and consultations name a person by the certificate's id, claims by its number. A
number may stand for several persons, and a person may have several numbers. One person
may hold a large share of the consultations, so these are counted per day before claims
look them up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalake.functions.parse import parse_iso_date
from vitalake.operators.match import best_match
from vitalake.operators.timeline import total_before
from vitalake.plans.claims import as_text, clean_claims
from vitalake.plans.consultations import diagnosis_rows, raw_consultations, read_closures
from vitalake.plans.crosswalk import REJECTED_DIAGNOSES
from vitalake.session import store


def persons_by_number(certificates: DataFrame) -> DataFrame:
    """Distinct pairs of certificate ``number`` and ``person``, the certificate's id."""
    pairs = certificates.select(F.col("numero_certificado").cast("long").alias("number"), F.col("id").alias("person"))
    return pairs.dropna().distinct()


def _term_days(policy_terms: DataFrame, persons: DataFrame) -> DataFrame:
    """For each ``number``, the days after which a term counts (1) or no longer counts (-1).

    Rows of one term may overlap; they are merged first, so that a term counts once.
    """
    end = F.when(F.col("fecha_fin_periodo").isNull(), F.to_date(F.lit("9999-12-31"))).otherwise(parse_iso_date("fecha_fin_periodo", "null"))
    start = parse_iso_date("fecha_inicio_vigencia", "null")
    terms = policy_terms.select("id", F.col("certificate_number").alias("person"), start.alias("start"), end.alias("end")).where("start <= end")
    terms = terms.join(persons, "person").select("number", "id", "start", "end").distinct()
    term = Window.partitionBy("number", "id").orderBy("start", "end")
    apart = F.col("start") > F.max("end").over(term.rowsBetween(Window.unboundedPreceding, -1))
    spells = terms.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int")).withColumn("spell", F.sum("apart").over(term))
    spells = spells.groupBy("number", "id", "spell").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    changes = F.array(F.struct(F.date_sub("start", 1).alias("day"), F.lit(1).alias("change")), F.struct(F.col("end").alias("day"), F.lit(-1).alias("change")))
    return spells.select("number", F.inline(changes))


def claims_coverage(claims: DataFrame, certificates: DataFrame, policy_terms: DataFrame) -> DataFrame:
    """Every claim with the number of policy terms that cover the day it occurred, and a verdict.

    ``coverage`` is ``no_date`` without a valid day of occurrence, ``no_person`` when no
    certificate has the claim's number, else ``covered`` or ``not_covered``. Terms include
    their first and last day; one without an end is open, one with an invalid date covers nothing.
    """
    typed = clean_claims(claims).select("SINIESTRO", F.col("NumCertificado").alias("number"), F.col("FECHA_OCURRIDO").alias("day"))
    persons = persons_by_number(certificates)
    covering = total_before(typed, _term_days(policy_terms, persons), ["number"])
    known = persons.select("number").distinct().withColumn("known", F.lit(True))
    verdict = (F.when(F.col("day").isNull(), "no_date").when(F.col("known").isNull(), "no_person")
               .when(F.col("total") > 0, "covered").otherwise("not_covered"))
    return typed.join(known, "number", "left").join(covering, ["number", "day"], "left").select(
        "SINIESTRO", F.col("number").alias("NumCertificado"), F.col("day").alias("FECHA_OCURRIDO"),
        F.coalesce("total", F.lit(0)).cast("long").alias("covering_terms"), verdict.alias("coverage"))


def _diagnoses(consultations: DataFrame) -> DataFrame:
    """``id``, ``certificate_number``, ``fecha_consulta`` and ``diagnosis``, a row for each diagnosis made."""
    return diagnosis_rows(read_closures(consultations), ("id", "certificate_number", "fecha_consulta"))


def _first_days(visits: DataFrame, persons: DataFrame, keys: list[str]) -> DataFrame:
    """For each of ``keys``, a change of 1 on the first day of every consultation."""
    day = parse_iso_date("fecha_consulta", "null")
    rows = visits.withColumn("day", day).where("day is not null").join(persons, F.col("certificate_number") == F.col("person"))
    return rows.groupBy(*keys, "id").agg(F.min("day").alias("day")).select(*keys, "day", F.lit(1).alias("change"))


def pathologies_of_claims(claims: DataFrame, pathologies: DataFrame) -> DataFrame:
    """Each claimed ``DIAGNOSIS`` with the ``pathology_name`` most similar to it and the ``similarity``, stored.

    A diagnosis without any similar name, or whose match was judged wrong on review, has no row.
    """
    pathologies = pathologies.groupBy("id").agg(F.min("name").alias("name"))  # a repeated entry must not repeat claims
    names = claims.select("DIAGNOSIS").where(F.col("DIAGNOSIS").isNotNull() & ~F.col("DIAGNOSIS").isin(*REJECTED_DIAGNOSES)).distinct()
    named = pathologies.select(F.col("id").alias("match_ord"), F.col("name").alias("pathology_name"))
    matched = best_match(names, "DIAGNOSIS", pathologies, "name", "id").join(named, "match_ord")
    return store(matched.select("DIAGNOSIS", "pathology_name", "similarity"), "matches")


def claims_diagnosed_before(claims: DataFrame, certificates: DataFrame, consultations: DataFrame, pathologies: DataFrame) -> DataFrame:
    """Every claim with its most similar pathology and whether earlier consultations had diagnosed it.

    ``consultations_before`` counts the person's consultations before the day of
    occurrence, ``diagnosed_before`` those among them with a diagnosis of that pathology's
    name. A diagnosis whose matches were judged wrong on review has no pathology.
    """
    matched = pathologies_of_claims(claims, pathologies)
    named = pathologies.select(F.col("id").alias("pathology"), F.col("name").alias("pathology_name")).distinct()
    typed = clean_claims(claims).withColumnsRenamed({"NumCertificado": "number", "FECHA_OCURRIDO": "day"})
    typed = typed.select("SINIESTRO", "CIE10", "DIAGNOSIS", "number", "day").join(matched, "DIAGNOSIS", "left")
    persons = persons_by_number(certificates)
    visits = raw_consultations(consultations).select("id", "certificate_number", "fecha_consulta")
    seen = total_before(typed, _first_days(visits, persons, ["number"]), ["number"])
    diagnosed = _first_days(_diagnoses(consultations).withColumnRenamed("diagnosis", "pathology").join(named, "pathology"), persons, ["number", "pathology_name"])
    diagnosed = total_before(typed, diagnosed, ["number", "pathology_name"]).withColumnRenamed("total", "diagnosed")
    out = typed.join(seen, ["number", "day"], "left").join(diagnosed, ["number", "pathology_name", "day"], "left")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return out.select("SINIESTRO", "CIE10", "DIAGNOSIS", F.col("day").alias("FECHA_OCURRIDO"), "pathology_name",
                      F.coalesce("similarity", F.lit(0)).alias("similarity"), count("total").alias("consultations_before"), count("diagnosed").alias("diagnosed_before"))


def insured_person_history(certificates: DataFrame, policy_terms: DataFrame, consultations: DataFrame, claims: DataFrame) -> DataFrame:
    """One row for each insured person: policy terms, consultations, diagnoses, claims and what was paid.

    Keys are counted once however often their rows repeat, and a claim movement that is
    repeated whole pays once. What a person lacks is 0, or null for dates.
    """
    person = F.col("certificate_number").alias("id")
    terms = policy_terms.select(person, F.col("id").alias("term")).groupBy("id").agg(F.count_distinct("term").alias("terms"))
    visits = consultations.select(person, F.col("id").alias("visit"), parse_iso_date("fecha_consulta", "null").alias("day")).groupBy("id").agg(
        F.count_distinct("visit").alias("consultations"), F.min("day").alias("first_consultation"), F.max("day").alias("last_consultation"))
    diagnoses = _diagnoses(consultations).select(person, "diagnosis").groupBy("id").agg(F.count_distinct("diagnosis").alias("diagnoses"))
    movements = clean_claims(as_text(claims).distinct()).select(F.col("NumCertificado").alias("number"), "SINIESTRO", "PAGOS")
    paid = movements.join(persons_by_number(certificates), "number").groupBy(F.col("person").alias("id")).agg(
        F.count_distinct("SINIESTRO").alias("claims"), F.sum("PAGOS").alias("paid"))
    out = certificates.select("id").distinct()
    for part in (terms, visits, diagnoses, paid):
        out = out.join(part, "id", "left")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return out.select("id", count("terms"), count("consultations"), count("diagnoses"), "first_consultation", "last_consultation",
                      count("claims"), F.coalesce("paid", F.lit(0)).cast("decimal(28,2)").alias("paid"))


def _covered_spells(policy_terms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The valid terms, and for each person and first day of a term the last day reached and the number of its ``period``.

    Terms that overlap or follow each other on the next day share a period.
    """
    open_end = F.col("fecha_fin_periodo").isNull()
    end = F.when(open_end, F.to_date(F.lit("9999-12-31"))).otherwise(parse_iso_date("fecha_fin_periodo", "null"))
    terms = policy_terms.select("certificate_number", "id", parse_iso_date("fecha_inicio_vigencia", "null").alias("start"), end.alias("end"), open_end.alias("open"))
    terms = terms.where("start <= end and certificate_number is not null")
    # One row for each first day keeps a person with very many terms to as many rows as there are days.
    days = terms.groupBy("certificate_number", "start").agg(F.max("end").alias("end"), F.max("open").alias("open"))
    person = Window.partitionBy("certificate_number").orderBy("start")
    before = F.max("end").over(person.rowsBetween(Window.unboundedPreceding, -1))
    first = F.coalesce(F.col("start") > F.date_add(before, 1), F.lit(False)).cast("int")
    return terms, days.withColumn("first", first).withColumn("period", F.sum("first").over(person))


def _periods(days: DataFrame) -> DataFrame:
    return days.groupBy("certificate_number", "period").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.max("open").alias("open"))


def coverage_periods(policy_terms: DataFrame) -> DataFrame:
    """The unbroken periods in which each person is covered, how many terms make them up and the gap before each.

    Terms that overlap or follow each other on the next day share a period. A term without an
    end is open, and so is its period: ``period_end`` is null. Terms with an invalid date, or
    that end before they start, cover nothing. Repeated rows change nothing.
    """
    terms, days = _covered_spells(policy_terms)
    ids = terms.select("certificate_number", "start", "id").distinct().join(days.select("certificate_number", "start", "period"), ["certificate_number", "start"])
    ids = ids.groupBy("certificate_number", "period").agg(F.count_distinct("id").alias("terms"))
    gap = F.datediff("start", F.lag("end").over(Window.partitionBy("certificate_number").orderBy("start"))) - 1
    return _periods(days).join(ids, ["certificate_number", "period"]).select(
        "certificate_number", F.col("start").alias("period_start"), F.when(~F.col("open"), F.col("end")).alias("period_end"), "terms", gap.alias("gap_days"))


def _insured_by_month(policy_terms: DataFrame) -> DataFrame:
    """What changes in each month (counted from year 0) in which periods of cover start or end.

    ``persons`` and ``whole`` (persons insured on all days) last until the next change;
    ``days`` of months covered in part, and ``again``, persons counted twice because a
    period ends and another starts, are those of the month alone. A period gives five rows
    at most, however many months it lasts.
    """
    number = lambda day: F.year(day) * 12 + F.month(day) - 1
    before = F.lag("last").over(Window.partitionBy("certificate_number").orderBy("start"))
    periods = _periods(_covered_spells(policy_terms)[1]).withColumns({"first": number("start"), "last": number("end")}).withColumn("before", before)
    longer = F.col("last") > F.col("first")
    start_days = F.datediff(F.least("end", F.last_day("start")), "start") + 1
    change = lambda month, persons=0, whole=0, days=0, again=0: F.struct(
        month.alias("number"), *(F.lit(v).cast("long").alias(n) for n, v in zip(("persons", "whole", "days", "again"), (persons, whole, days, again), strict=True)))
    first, last = F.col("first"), F.col("last")
    changes = F.array(change(first, 1, 0, start_days, F.coalesce(F.col("before") == first, F.lit(False)).cast("int")), change(last + 1, -1),
                      change(first + 1, 0, longer.cast("int")), change(last, 0, -longer.cast("int"), F.when(longer, F.dayofmonth("end")).otherwise(0)))
    return periods.select(F.inline(changes)).groupBy("number").agg(*[F.sum(c).alias(c) for c in ("persons", "whole", "days", "again")])


def claims_experience(claims: DataFrame, policy_terms: DataFrame) -> DataFrame:
    """For each month, from the first claim to the last, the persons and days insured beside the claims and their cost.

    Overlapping terms of a person count once. Claim movements repeated whole pay once, and
    count whether or not their person is insured. Without a dated claim there is no month.
    """
    paid = clean_claims(as_text(claims).distinct()).where("FECHA_OCURRIDO is not null").groupBy(F.trunc("FECHA_OCURRIDO", "month").alias("start")).agg(
        F.count_distinct("SINIESTRO").alias("claims"), F.sum("PAGOS").alias("paid"))
    paid = store(paid, "paid")
    months = paid.agg(F.min("start").alias("a"), F.max("start").alias("b")).where("a is not null").select(F.explode(F.expr("sequence(a, b, interval 1 month)")).alias("start"))
    months = months.join(paid, "start", "left").withColumn("number", F.year("start") * 12 + F.month("start") - 1)
    # From here on there is one row a month, so one task can add them up in order.
    upto = lambda c: F.coalesce(F.sum(c).over(Window.orderBy("number")), F.lit(0))
    here = lambda c: F.coalesce(c, F.lit(0))
    out = months.join(_insured_by_month(policy_terms), "number", "full").withColumns({
        "insured": upto("persons") - here("again"), "insured_days": upto("whole") * F.dayofmonth(F.last_day("start")) + here("days")}).where("start is not null")
    total = here("paid").cast("decimal(28,2)")
    return out.select((F.year("start") * 100 + F.month("start")).cast("int").alias("month"), "insured", "insured_days", here("claims").cast("long").alias("claims"),
                      total.alias("paid"), F.when(F.col("insured") > 0, total.cast("double") / F.col("insured")).alias("paid_per_insured"))


def consultation_follow_ups(consultations: DataFrame) -> DataFrame:
    """Consultations that left something for the next one, with the person's next day of consultation.

    Any later consultation of the same person counts, whatever its specialty. Rows repeated
    whole count once. Without a valid date or person there is no next one.
    """
    once = raw_consultations(consultations).distinct()
    day = parse_iso_date("fecha_consulta", "null").alias("consulted_on")
    visits = once.select("certificate_number", day).dropna().distinct()
    following = visits.withColumn("next_consultation", F.lead("consulted_on").over(Window.partitionBy("certificate_number").orderBy("consulted_on")))
    pending = read_closures(once).where("day_note_next_consultation_pending != ''").select(
        F.col("id").alias("consultation_id"), "certificate_number", day, F.col("day_note_next_consultation_pending").alias("pending"), F.col("pause_consultations").alias("paused"))
    return pending.join(following, ["certificate_number", "consulted_on"], "left").select(
        "consultation_id", "certificate_number", "consulted_on", "pending", "paused", "next_consultation", F.datediff("next_consultation", "consulted_on").alias("days"))


def pathology_burden(pathologies: DataFrame, consultations: DataFrame, claims: DataFrame) -> DataFrame:
    """For each name in the pathology catalog, the consultations and persons diagnosed with it, and its claims.

    A claim belongs to the name most similar to its diagnosis. Entries that share a name are
    one pathology, and rows repeated whole count once.
    """
    named = pathologies.select(F.col("id").alias("diagnosis"), F.col("name").alias("pathology_name")).dropna().distinct()
    found = diagnosis_rows(read_closures(consultations), ("id", "certificate_number")).join(named, "diagnosis")
    found = found.groupBy("pathology_name").agg(F.count_distinct("id").alias("consultations"), F.count_distinct("certificate_number").alias("persons"))
    paid = clean_claims(as_text(claims).distinct()).join(pathologies_of_claims(claims, pathologies), "DIAGNOSIS")
    paid = paid.groupBy("pathology_name").agg(F.count_distinct("SINIESTRO").alias("claims"), F.sum("PAGOS").alias("paid"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return named.select("pathology_name").distinct().join(found, "pathology_name", "left").join(paid, "pathology_name", "left").select(
        "pathology_name", count("consultations"), count("persons"), count("claims"), F.coalesce("paid", F.lit(0)).cast("decimal(28,2)").alias("paid"))


def _age_allows(limit: str, lowest: bool):
    """Whether the age on ``day`` of a person born on ``born`` keeps a limit such as ``018A`` (years) or ``028D`` (days)."""
    number = F.regexp_extract(limit, "^([0-9]{3})[AD]$", 1).try_cast("int")
    ymd = lambda c: F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)
    age = F.when(F.endswith(F.col(limit), F.lit("A")), F.floor((ymd("day") - ymd("born")) / 10000)).otherwise(F.datediff("day", "born"))
    return F.coalesce(age >= number if lowest else age <= number, F.lit(True))


def claims_icd_check(claims: DataFrame, icd_catalog: DataFrame, certificates: DataFrame) -> DataFrame:
    """Every claim with its code in the ICD catalog, whether the name agrees and whether the patient can have it.

    ``catalog_code`` is null for codes that the catalog lacks, and the verdicts with it.
    ``patient_allowed`` asks for one entry of the code whose limits of sex and age allow one
    of the persons with the claim's number; it is null if there is none. Values that are
    missing or unknown restrict nothing.
    """
    clean = clean_claims(claims)
    code = F.upper(F.regexp_replace("CIE10", r"[\s.]", ""))
    rows = clean.select("SINIESTRO", "CIE10", "DIAGNOSIS", F.when(F.length(code) == 3, F.concat(code, F.lit("X"))).otherwise(code).alias("code"),
                        F.trim("DIAGNOSIS").alias("said"), F.col("NumCertificado").alias("number"), F.col("FECHA_OCURRIDO").alias("day"))
    entries = icd_catalog.withColumnRenamed("CATALOG_KEY", "code")
    known = entries.select("code").distinct().withColumn("known", F.lit(True))
    names = entries.select("code", F.trim("NOMBRE").alias("said")).dropna().distinct().withColumn("agrees", F.lit(True))
    limits = entries.select("code", "LSEX", "LINF", "LSUP").distinct()
    patients = certificates.select(F.col("numero_certificado").cast("long").alias("number"), F.upper(F.trim("sexo")).alias("sex"), parse_iso_date("fecha_nacimiento", "null").alias("born")).distinct()
    sex = ~F.coalesce(((F.col("LSEX") == "HOMBRE") & (F.col("sex") == "F")) | ((F.col("LSEX") == "MUJER") & (F.col("sex") == "M")), F.lit(False))
    asked = rows.select("code", "number", F.coalesce("day", F.to_date(F.lit("0001-01-01"))).alias("on")).distinct().withColumn("day", F.when(F.col("on") > "0001-01-01", F.col("on")))
    allowed = asked.join(patients, "number").join(limits, "code").groupBy("code", "number", "on").agg(
        F.max(sex & _age_allows("LINF", True) & _age_allows("LSUP", False)).alias("patient_allowed"))
    out = rows.withColumn("on", F.coalesce("day", F.to_date(F.lit("0001-01-01")))).join(known, "code", "left").join(names, ["code", "said"], "left").join(allowed, ["code", "number", "on"], "left")
    return out.select("SINIESTRO", "CIE10", "DIAGNOSIS", F.when(F.col("known"), F.col("code")).alias("catalog_code"),
                      F.when(F.col("known"), F.coalesce("agrees", F.lit(False))).alias("name_agrees"), "patient_allowed")
