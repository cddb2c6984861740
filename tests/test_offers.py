"""Personalized offers against brute force: every applicant x open vacancy
pair scored directly and ranked."""

import datetime
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from jobfold.operators import enrich as E
from jobfold.operators import marts as M
from jobfold.plans import core
from jobfold.sources.tables import read_table


def test_offers_equal_brute_force(spark):
    d = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    got = sorted(map(tuple, core.personalized_offers(spark, d).collect()))
    c = core.core_vacancies(spark, d)
    stacks = E.vacancy_stack(c, read_table(spark, d, "tech_aliases"))
    o = M.with_industry(M.open_core(c), read_table(spark, d, "company_industries")).join(stacks, "vacancy_key")
    apps = read_table(spark, d, "applicants")
    a = apps.select("applicant_id", F.lower(F.trim("industry")).alias("ai"))
    at = M.applicant_stacks(apps, read_table(spark, d, "tech_aliases")).groupBy("applicant_id").agg(
        F.collect_set("technology").alias("ts"))
    pairs = a.join(at, "applicant_id", "left").crossJoin(
        o.select("vacancy_key", "first_seen", F.lower("industry").alias("vi"), "stack"))
    pairs = pairs.withColumn("industry_match", F.coalesce(F.col("ai") == F.col("vi"), F.lit(False))).withColumn(
        "overlap", F.size(F.array_intersect(F.coalesce("ts", F.array().cast("array<string>")), "stack")).cast("int"))
    pairs = pairs.where("industry_match or overlap >= 1")
    w = Window.partitionBy("applicant_id").orderBy(
        F.desc("industry_match"), F.desc("overlap"), F.desc("first_seen"), F.asc("vacancy_key"))
    want = pairs.withColumn("rank", F.row_number().over(w)).where("rank <= 10").select(
        "applicant_id", F.col("rank").cast("int"), "vacancy_key", "industry_match", "overlap")
    assert got == sorted(map(tuple, want.collect()))


def test_a_profile_meets_few_of_the_vacancies_that_share_a_technology(spark):
    names = [f"t{i:02}" for i in range(16)]
    stacks = [sorted({names[i % 7], names[i * i % 11], names[i // 5 % 16], "common"}) for i in range(600)] + [names + ["common"]]
    day = datetime.date(2023, 1, 1)
    rows = [(f"v{i:03}", day + datetime.timedelta(i % 50), "", sorted(s)) for i, s in enumerate(stacks)]
    vacancies = spark.createDataFrame(rows, "vacancy_key string, first_seen date, scope string, stack array<string>")
    wanted = {"one": ["common"], "few": ["common", "t01", "t04"], "many": sorted([*names[:12], "common"]), "other": ["unknown"]}
    profiles = spark.createDataFrame([(p, "", t) for p, t in wanted.items()], "profile string, scope string, technologies array<string>")

    got = {}
    for profile, vacancy in M.stack_candidates(profiles, vacancies, 5).collect():
        got.setdefault(profile, set()).add(vacancy)
    for profile, technologies in wanted.items():
        scored = [(-len(set(technologies) & set(s)), -seen.toordinal(), key) for key, seen, _, s in rows if set(technologies) & set(s)]
        assert {key for *_, key in sorted(scored)[:5]} <= got.get(profile, set())
    assert len(got["one"]) < 40 and len(got["few"]) < 40 and "other" not in got
