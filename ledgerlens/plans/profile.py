"""Party attributes: email parts, age, registration calendar, tenure band,
payer-name labels and the account profile block."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import clean_label, email_parts
from ledgerlens.functions.time import (days_between, hours_between, minutes_between,
                                       ts_lit, weekday_name, years_between)
from ledgerlens.operators.dominant import most_frequent
from ledgerlens.plans.population import (DEFAULT_CUT, SQL_CUT, SQL_CUT_DAY, active_accounts,
                                         active_population_sql)
from ledgerlens.sources.tables import Sources

MAX_AGE_YEARS = 120


def email_parts_frame(src) -> DataFrame:
    domain, suffix = email_parts("email")
    return src.parties.select("account_id", domain.alias("email_domain"),
                              suffix.alias("email_suffix"))


def email_parts_query(spark, data_dir) -> DataFrame:
    """Email domain and suffix of every party."""
    return email_parts_frame(Sources(spark, data_dir))


def age_expr(cut):
    a = years_between(F.col("birth_date"), ts_lit(cut))
    return F.when(F.col("birth_date").isNull() | (a >= MAX_AGE_YEARS) | (a < 0), F.lit(-1)) \
        .otherwise(a).cast("int")


def age_years_frame(src, cut=DEFAULT_CUT) -> DataFrame:
    return src.parties.select("account_id", age_expr(cut).alias("age_years"))


def age_years(spark, data_dir, cut=DEFAULT_CUT) -> DataFrame:
    """Age of each party in calendar-year boundaries at the cut (-1 when unknown)."""
    return age_years_frame(Sources(spark, data_dir), cut)


def calendar_columns(cut):
    c = ts_lit(cut)
    return [
        F.coalesce(F.month("registered_at"), F.lit(0)).cast("int").alias("reg_month"),
        F.coalesce(F.month("first_load_at"), F.lit(0)).cast("int").alias("ftl_month"),
        weekday_name("registered_at").alias("reg_weekday"),
        weekday_name("first_load_at").alias("ftl_weekday"),
        minutes_between(F.col("registered_at"), F.col("registration_completed_at"))
        .alias("minutes_to_complete"),
        hours_between(F.col("registered_at"), F.col("first_load_at")).alias("hours_to_first_load"),
        days_between(F.col("registered_at"), c).alias("days_since_registration"),
        days_between(F.col("first_load_at"), c).alias("tenure"),
    ]


def registration_calendar_frame(src, cut=DEFAULT_CUT) -> DataFrame:
    return src.parties.select("account_id", *calendar_columns(cut))


def registration_calendar(spark, data_dir, cut=DEFAULT_CUT) -> DataFrame:
    """Calendar parts and gaps of each party's registration and first load."""
    return registration_calendar_frame(Sources(spark, data_dir), cut)


def band_expr(tenure):
    t = F.col(tenure) if isinstance(tenure, str) else tenure
    return (F.when(t <= 30, F.lit("Seniority_30"))
             .when(t <= 90, F.lit("Seniority_30-90"))
             .when(t <= 180, F.lit("Seniority_90-180"))
             .otherwise(F.lit("Seniority_180+")))


def tenure_band_frame(src, cut=DEFAULT_CUT) -> DataFrame:
    pop = active_accounts(src, cut, extra=["signup_vertical", "country"])
    tenure = days_between(F.col("first_load_at"), ts_lit(cut))
    out = pop.select(
        "account_id",
        F.coalesce(F.trim("signup_vertical"), F.lit("Unknown")).alias("vertical"),
        F.coalesce(F.col("country"), F.lit("Unknown")).alias("country"),
        tenure.alias("tenure"))
    out = out.withColumn("band", band_expr("tenure"))
    return out.withColumn("segment_key", F.concat_ws(" ", "vertical", "country", "band"))


def tenure_band(spark, data_dir, cut=DEFAULT_CUT) -> DataFrame:
    """Segment key (vertical, country, tenure band) of each active account."""
    return tenure_band_frame(Sources(spark, data_dir), cut)


def clean_labels_frame(src, width: int = 30) -> DataFrame:
    loads = src.loads.where(F.col("payer_id").isNotNull()).select("payer_id", "payer_name")
    modes = most_frequent(loads, ["payer_id"], {"name": "payer_name"}, null_label="")
    return modes.select("payer_id", clean_label(F.col("name_mode"), width).alias("clean_name"),
                        F.col("name_distinct").alias("name_variants"))


def clean_labels(spark, data_dir) -> DataFrame:
    """Normalised payer names (lower case, letters, digits, space, hyphen, 30 chars)."""
    return clean_labels_frame(Sources(spark, data_dir))


PROFILE_TEXT = ("language", "country", "nationality", "utm_source", "utm_medium",
                "utm_campaign", "signup_method", "signup_flow", "programme", "signup_vertical",
                "phone_country", "phone_type")


def account_profile_frame(src, cut=DEFAULT_CUT) -> DataFrame:
    extra = ["registered_at", "registration_completed_at", "birth_date", "email", "city",
             "vip_tier", "security_question_1", "security_question_2",
             "security_question_3", *PROFILE_TEXT]
    pop = active_accounts(src, cut, extra=extra)
    domain, suffix = email_parts("email")
    return pop.select(
        "account_id", *calendar_columns(cut),
        domain.alias("email_domain"), suffix.alias("email_suffix"),
        age_expr(cut).alias("age_years"),
        *[F.coalesce(F.trim(c), F.lit("None")).alias(c) for c in PROFILE_TEXT],
        F.coalesce(F.trim("city"), F.lit("None")).alias("city"),
        F.coalesce("vip_tier", F.lit(-1)).alias("vip_tier"),
        *[F.coalesce(f"security_question_{i}", F.lit(-1)).alias(f"security_question_{i}")
          for i in (1, 2, 3)])


def account_profile(spark, data_dir, cut=DEFAULT_CUT) -> DataFrame:
    """Registration and first-load gaps, email domain, demographics, calendar parts,
    tenure and sign-up attributes of each active account."""
    return account_profile_frame(Sources(spark, data_dir), cut)


# ------------------------------------------------ DuckDB statements
# What the queries above return, stated over the source tables registered
# as views under their own names, at the default parameters.  Tests compare
# the Spark plans with them.
AGE_YEARS_SQL = f"""
SELECT account_id,
  CAST(CASE WHEN birth_date IS NULL THEN -1
            WHEN year({SQL_CUT_DAY}) - year(birth_date) >= 120 THEN -1
            WHEN year({SQL_CUT_DAY}) - year(birth_date) < 0 THEN -1
            ELSE year({SQL_CUT_DAY}) - year(birth_date) END AS INTEGER) AS age_years
FROM parties
"""


EMAIL_PARTS_SQL = """
WITH e AS (SELECT account_id, lower(trim(email)) AS em FROM parties),
a AS (
  SELECT account_id,
    CASE WHEN em IS NULL OR strpos(em, '@') = 0 THEN NULL
         ELSE substr(em, strpos(em, '@') + 1) END AS rest
  FROM e)
SELECT account_id,
  CASE WHEN rest IS NULL THEN ''
       WHEN strpos(rest, '.') = 0 THEN rest
       ELSE substr(rest, 1, strpos(rest, '.') - 1) END AS email_domain,
  CASE WHEN rest IS NULL OR strpos(rest, '.') = 0 THEN ''
       ELSE substr(rest, strpos(rest, '.') + 1) END AS email_suffix
FROM a
"""

CLEAN_LABELS_SQL = """
WITH l AS (SELECT payer_id, payer_name FROM loads WHERE payer_id IS NOT NULL),
c AS (SELECT payer_id, payer_name, count(*) AS k FROM l WHERE payer_name IS NOT NULL
      GROUP BY payer_id, payer_name),
m AS (
  SELECT payer_id, payer_name FROM (
    SELECT *, row_number() OVER (PARTITION BY payer_id ORDER BY k DESC, payer_name) AS rn
    FROM c)
  WHERE rn = 1),
v AS (SELECT payer_id, count(DISTINCT payer_name) AS name_variants FROM l GROUP BY payer_id)
SELECT v.payer_id,
  coalesce(substr(trim(regexp_replace(lower(m.payer_name), '[^a-z0-9 \\-]', '', 'g')), 1, 30), '')
    AS clean_name,
  v.name_variants
FROM v LEFT JOIN m USING (payer_id)
"""


TENURE_BAND_SQL = f"""
WITH {active_population_sql(SQL_CUT, SQL_CUT_DAY)},
t AS (
  SELECT account_id, coalesce(trim(signup_vertical), 'Unknown') AS vertical,
    coalesce(country, 'Unknown') AS country,
    date_diff('day', first_load_at, {SQL_CUT}) AS tenure
  FROM act),
b AS (
  SELECT *, CASE WHEN tenure <= 30 THEN 'Seniority_30' WHEN tenure <= 90 THEN 'Seniority_30-90'
                 WHEN tenure <= 180 THEN 'Seniority_90-180' ELSE 'Seniority_180+' END AS band
  FROM t)
SELECT account_id, vertical, country, tenure, band,
  vertical || ' ' || country || ' ' || band AS segment_key
FROM b
"""


REGISTRATION_CALENDAR_SQL = f"""
SELECT account_id,
  CAST(coalesce(month(registered_at), 0) AS INTEGER) AS reg_month,
  CAST(coalesce(month(first_load_at), 0) AS INTEGER) AS ftl_month,
  dayname(registered_at) AS reg_weekday, dayname(first_load_at) AS ftl_weekday,
  date_diff('minute', registered_at, registration_completed_at) AS minutes_to_complete,
  date_diff('hour', registered_at, first_load_at) AS hours_to_first_load,
  date_diff('day', registered_at, {SQL_CUT}) AS days_since_registration,
  date_diff('day', first_load_at, {SQL_CUT}) AS tenure
FROM parties
"""
