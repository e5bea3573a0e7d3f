"""Customer contact quality, identity resolution and the segment export.

Contact checks are per-row regular expressions evaluated inside Spark (see
``tessera.functions.text`` for the rules). Identity clusters link accounts through a shared
taxpayer id or e-mail and resolve the links transitively with iterative label propagation,
never by pairing every account of a shared value with every other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import ascii_digits, is_cpf, is_email, is_phone
from tessera.operators.graph import connected_components
from tessera.sources.tables import read_table

# Contact rules: report name, column in usuarios, column in pessoas, check.
RULES = (("CPF", "Cpf", "cpf", is_cpf), ("EMAIL", "Email", "email", is_email),
         ("PHONE", "TelefoneCelular", "telefone", is_phone))


def contact_flags(df: DataFrame, cpf: str, email: str, phone: str) -> list:
    return [is_cpf(cpf).alias("CPF_OK"), is_email(email).alias("EMAIL_OK"), is_phone(phone).alias("PHONE_OK")]


def quality_summary(users: DataFrame) -> DataFrame:
    """Valid, invalid and missing counts per rule, from one aggregate over the table."""
    aggs = []
    for rule, column, _, check in RULES:
        aggs += [F.count(F.when(check(column), 1)).alias(f"{rule}_v"),
                 F.count(F.when(F.col(column).isNotNull() & ~check(column), 1)).alias(f"{rule}_i"),
                 F.count(F.when(F.col(column).isNull(), 1)).alias(f"{rule}_n")]
    counts = users.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(rule).alias("REGRA"), F.col(f"{rule}_v").alias("VALIDOS"),
                              F.col(f"{rule}_i").alias("INVALIDOS"), F.col(f"{rule}_n").alias("NULOS"))
                     for rule, *_ in RULES])
    return counts.select(F.inline(rows))


def identity_keys(users: DataFrame) -> DataFrame:
    """``item, key`` memberships: an 11-digit taxpayer id, or a trimmed lower-case e-mail with '@'."""
    cpf = ascii_digits("Cpf")
    email = F.lower(F.trim("Email"))
    by_cpf = users.where(F.length(cpf) == 11).select(F.col("CodigoUsuario").alias("item"),
                                                     F.concat(F.lit("cpf:"), cpf).alias("key"))
    by_email = users.where(email.contains("@")).select(F.col("CodigoUsuario").alias("item"),
                                                       F.concat(F.lit("email:"), email).alias("key"))
    return by_cpf.unionByName(by_email)


def identity_clusters(users: DataFrame) -> DataFrame:
    comps = connected_components(identity_keys(users).where(F.col("item").isNotNull()))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("TAMANHO"))
    return (comps.join(sizes.where(F.col("TAMANHO") >= 2), "component")
            .select(F.col("item").alias("CodigoUsuario"), F.col("component").alias("GRUPO"), "TAMANHO"))


def locale_conflicts(segments: DataFrame) -> DataFrame:
    norm = F.upper(F.trim("Locale"))
    return (segments.where(F.col("Locale").isNotNull()).select("CodigoUsuario", norm.alias("loc")).distinct()
            .groupBy("CodigoUsuario").agg(F.array_sort(F.collect_list("loc")).alias("LOCALES"))
            .where(F.size("LOCALES") > 1))


def segment_snapshot(segments: DataFrame) -> DataFrame:
    """The latest segment row per user; ties prefer a non-NULL locale, then the smallest locale,
    then the smallest segment. Two partial aggregates (latest time, then the preferred row among
    the rows at that time) instead of a per-user sort, so a user with very many rows is still
    reduced on the map side."""
    latest = segments.groupBy("CodigoUsuario").agg(F.max("DataAtualizacao").alias("DataAtualizacao"))
    at_latest = segments.join(latest, ["CodigoUsuario", "DataAtualizacao"], "left_semi")
    best = at_latest.groupBy("CodigoUsuario", "DataAtualizacao").agg(
        F.min(F.struct(F.col("Locale").isNull().alias("no_locale"), "Locale", "Segmento")).alias("b"))
    return best.select("CodigoUsuario", "b.Locale", "b.Segmento", "DataAtualizacao")


# ---------------------------------------------------------------------------------------
# Runners


def validate_contacts(spark: SparkSession, root: str) -> DataFrame:
    users = read_table(spark, root, "usuarios")
    return users.select("CodigoUsuario", *contact_flags(users, "Cpf", "Email", "TelefoneCelular"))


def contact_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality_summary(read_table(spark, root, "usuarios"))


def user_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    return identity_clusters(read_table(spark, root, "usuarios"))


def user_locale_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return locale_conflicts(read_table(spark, root, "segmentacao"))


def user_segment_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return segment_snapshot(read_table(spark, root, "segmentacao"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB, raw tables registered as views under their own names). RE2 has no
# Unicode meaning for \d and \s, so the classes are spelled out as in the Spark patterns.

_D = r"\p{Nd}"
_WS = r"[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]"
_CPF_RE = rf"^{_D}{{3}}\.{_D}{{3}}\.{_D}{{3}}-{_D}{{2}}"
_EMAIL_RE = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\n?\z"
_PHONE_RE = rf"^\({_D}{{2}}\){_WS}{_D}{{4,5}}-{_D}{{4}}\n?\z"


def _flags_sql(cpf: str, email: str, phone: str) -> str:
    return (f"coalesce(regexp_matches({cpf}, '{_CPF_RE}'), false) AS CPF_OK, "
            f"coalesce(regexp_matches({email}, '{_EMAIL_RE}'), false) AS EMAIL_OK, "
            f"coalesce(regexp_matches({phone}, '{_PHONE_RE}'), false) AS PHONE_OK")


VALIDATE_CONTACTS_SQL = f"SELECT CodigoUsuario, {_flags_sql('Cpf', 'Email', 'TelefoneCelular')} FROM usuarios"

CONTACT_QUALITY_SUMMARY_SQL = f"""
WITH f AS (SELECT Cpf, Email, TelefoneCelular, {_flags_sql('Cpf', 'Email', 'TelefoneCelular')} FROM usuarios)
SELECT 'CPF' AS REGRA, count(*) FILTER (WHERE CPF_OK) AS VALIDOS,
       count(*) FILTER (WHERE Cpf IS NOT NULL AND NOT CPF_OK) AS INVALIDOS, count(*) FILTER (WHERE Cpf IS NULL) AS NULOS
FROM f
UNION ALL
SELECT 'EMAIL', count(*) FILTER (WHERE EMAIL_OK), count(*) FILTER (WHERE Email IS NOT NULL AND NOT EMAIL_OK),
       count(*) FILTER (WHERE Email IS NULL) FROM f
UNION ALL
SELECT 'PHONE', count(*) FILTER (WHERE PHONE_OK),
       count(*) FILTER (WHERE TelefoneCelular IS NOT NULL AND NOT PHONE_OK),
       count(*) FILTER (WHERE TelefoneCelular IS NULL) FROM f
"""

VALIDATE_SCHOOL_CONTACTS_SQL = f"SELECT pessoa_id, papel, {_flags_sql('cpf', 'email', 'telefone')} FROM pessoas"

USER_IDENTITY_CLUSTERS_SQL = r"""
WITH RECURSIVE k AS (
  SELECT CodigoUsuario AS u, 'cpf:' || regexp_replace(Cpf, '[^0-9]', '', 'g') AS key FROM usuarios
  WHERE length(regexp_replace(Cpf, '[^0-9]', '', 'g')) = 11
  UNION
  SELECT CodigoUsuario, 'email:' || lower(trim(Email, ' ')) FROM usuarios WHERE contains(lower(trim(Email, ' ')), '@')),
e AS (SELECT DISTINCT a.u AS x, b.u AS y FROM k a JOIN k b ON a.key = b.key),
reach(x, y) AS (SELECT x, y FROM e UNION SELECT r.x, e.y FROM reach r JOIN e ON e.x = r.y),
g AS (SELECT x AS CodigoUsuario, min(y) AS GRUPO FROM reach GROUP BY 1),
s AS (SELECT GRUPO, count(*) AS TAMANHO FROM g GROUP BY 1)
SELECT g.CodigoUsuario, g.GRUPO, s.TAMANHO FROM g JOIN s ON s.GRUPO = g.GRUPO WHERE s.TAMANHO >= 2
"""

USER_LOCALE_CONFLICTS_SQL = """
SELECT CodigoUsuario, list_sort(list(DISTINCT upper(trim(Locale, ' ')))) AS LOCALES
FROM segmentacao WHERE Locale IS NOT NULL GROUP BY 1
HAVING count(DISTINCT upper(trim(Locale, ' '))) > 1
"""

USER_SEGMENT_SNAPSHOT_SQL = """
SELECT CodigoUsuario, Locale, Segmento, DataAtualizacao FROM (
  SELECT *, row_number() OVER (PARTITION BY CodigoUsuario
                               ORDER BY DataAtualizacao DESC, Locale IS NULL, Locale, Segmento) AS rn
  FROM segmentacao) WHERE rn = 1
"""
