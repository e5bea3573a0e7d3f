"""School register: transcripts, rosters, teacher history, bulk changes and quality checks.

The register keeps lists inside rows: a student's grade history (``pessoas.historico``, in
the order recorded) and a class's enrolled students (``turmas.alunos``, in enrolment order).
Reports that need the order explode a list with its position, join what they need, and
rebuild the list sorted by that position, so order and repeats survive the shuffle. Lists
are bounded by one student's or one class's size.

Changes are applied in bulk: a batch of grades, enrolments or closures is joined to the
register in one pass instead of one object at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import is_cpf, is_email, is_phone
from tessera.sources.tables import read_table

STUDENT, TEACHER = "aluno", "professor"
OPEN, CLOSED = "Ativa", "Finalizada"
WEEKDAYS = ("segundas", "terças", "quartas", "quintas", "sextas", "sábados", "domingos")
_GRADE = "struct<curso:string,nota_final:double>"


def _ordered_values(pairs: str, value: str) -> F.Column:
    """From an array of (position, value) structs, the values sorted by position."""
    return F.transform(F.array_sort(F.col(pairs)), lambda x: x[value])


def transcripts(people: DataFrame) -> DataFrame:
    """Each student with the grade list as recorded (no shuffle: a projection of the register)."""
    return people.where(F.col("papel") == STUDENT).select(
        "pessoa_id", "nome",
        F.coalesce(F.col("historico"), F.array().cast(f"array<{_GRADE}>")).alias("HISTORICO"))


def teacher_courses(people: DataFrame, classes: DataFrame) -> DataFrame:
    """Each teacher with the distinct course names of the classes they closed, in closing order."""
    closed = classes.where(F.col("closed_seq").isNotNull() & F.col("curso.nome").isNotNull()).select(
        "professor_id", F.col("curso.nome").alias("curso"), "closed_seq")
    firsts = closed.groupBy("professor_id", "curso").agg(F.min("closed_seq").alias("seq"))
    lists = firsts.groupBy("professor_id").agg(F.collect_list(F.struct("seq", "curso")).alias("_p")).select(
        F.col("professor_id").alias("pessoa_id"), _ordered_values("_p", "curso").alias("CURSOS"))
    teachers = people.where(F.col("papel") == TEACHER).select("pessoa_id", "nome")
    return teachers.join(lists, "pessoa_id", "left").select(
        "pessoa_id", "nome", F.coalesce("CURSOS", F.array().cast("array<string>")).alias("CURSOS"))


def enrolments(classes: DataFrame) -> DataFrame:
    """``turma_id, aluno_id, SEQ``: one row per listed student, with the 1-based list position."""
    return (classes.select("turma_id", F.posexplode("alunos").alias("pos", "aluno_id"))
            .where(F.col("aluno_id").isNotNull())
            .select("turma_id", "aluno_id", (F.col("pos") + 1).cast("int").alias("SEQ")))


def grade_records(people: DataFrame) -> DataFrame:
    """``aluno_id, SEQ, curso, nota_final``: one row per recorded grade of a student."""
    return (people.where(F.col("papel") == STUDENT)
            .select(F.col("pessoa_id").alias("aluno_id"), F.posexplode("historico").alias("pos", "g"))
            .select("aluno_id", (F.col("pos") + 1).cast("int").alias("SEQ"), "g.curso", "g.nota_final"))


def rosters(classes: DataFrame, people: DataFrame) -> DataFrame:
    """Each class with course, teacher, schedule, student names in enrolment order, status."""
    names = people.select("pessoa_id", "nome")
    listed = (enrolments(classes).join(names.withColumnRenamed("pessoa_id", "aluno_id"), "aluno_id")
              .groupBy("turma_id").agg(F.collect_list(F.struct("SEQ", "nome")).alias("_p"))
              .select("turma_id", _ordered_values("_p", "nome").alias("_names")))
    teacher = names.select(F.col("pessoa_id").alias("professor_id"), F.col("nome").alias("PROFESSOR"))
    return (classes.join(teacher, "professor_id", "left").join(listed, "turma_id", "left")
            .select("turma_id", "codigo", F.col("curso.nome").alias("CURSO"), "PROFESSOR", "horario",
                    F.coalesce("_names", F.array().cast("array<string>")).alias("ALUNOS"),
                    F.when(F.col("ativa"), OPEN).otherwise(CLOSED).alias("STATUS")))


def timetable(classes: DataFrame) -> DataFrame:
    """``turma_id, DIA, HORA``: one row for each weekday of a class's schedule text.

    The text lists weekdays, separated by ``,`` or `` e ``, then a comma and the start time, as in
    ``Segundas, Quartas e Sextas, 07:30``. Case and surrounding spaces don't matter. A class with any other text has no row."""
    text = F.lower("horario")
    hour = F.trim(F.regexp_extract(text, r"(?s)^.*,([^,]*)\z", 1))
    days = F.transform(F.split(F.regexp_extract(text, r"(?s)^(.*),[^,]*\z", 1), ",| e ", -1), lambda day: F.trim(day))
    known = F.forall(days, lambda day: day.isin(*WEEKDAYS)) & hour.rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]\z")
    return (classes.select("turma_id", hour.alias("HORA"), days.alias("days"), known.alias("known")).where("known")
            .select("turma_id", F.explode(F.array_distinct("days")).alias("DIA"), "HORA"))


def clashes(classes: DataFrame) -> DataFrame:
    """``PESSOA, DIA, HORA, TURMAS``: times at which a student or teacher is booked into several active classes.

    Each class's people and times are bounded by the class, so only they are repeated. Bookings are de-duplicated
    before they are gathered per person and time."""
    active = classes.where("ativa and turma_id is not null")
    people = F.array_distinct(F.concat(F.coalesce("alunos", F.array().cast("array<bigint>")), F.array("professor_id")))
    booked = (active.select("turma_id", F.explode(people).alias("PESSOA")).where(F.col("PESSOA").isNotNull())
              .join(timetable(active), "turma_id"))
    return (booked.groupBy("PESSOA", "DIA", "HORA").agg(F.array_sort(F.collect_set("turma_id")).alias("TURMAS"))
            .where(F.size("TURMAS") > 1))


def close(classes: DataFrame, closures: DataFrame) -> DataFrame:
    """Applies a batch of closures (``turma_id, seq``): the class becomes inactive and keeps the
    first closing order it ever received, so applying a batch again changes nothing. Teachers
    are credited through ``closed_seq`` (see ``teacher_courses``)."""
    first = closures.groupBy("turma_id").agg(F.min("seq").alias("_seq"))
    joined = classes.join(first, "turma_id", "left")
    closing = F.col("_seq").isNotNull()
    return joined.select(*[
        (F.when(closing, F.lit(False)).otherwise(F.col("ativa")).alias("ativa") if c == "ativa" else
         F.coalesce(F.col("closed_seq"), F.col("_seq")).alias("closed_seq") if c == "closed_seq" else F.col(c))
        for c in classes.columns])


def append_grades(people: DataFrame, grades: DataFrame) -> DataFrame:
    """Appends a batch of grades (``aluno_id, curso, nota_final, seq``) to the students' histories,
    in ``seq`` order, after what they already hold."""
    added = grades.groupBy("aluno_id").agg(
        F.collect_list(F.struct(F.col("seq"), F.struct("curso", "nota_final").alias("g"))).alias("_p"))
    added = added.select(F.col("aluno_id").alias("pessoa_id"), _ordered_values("_p", "g").alias("_new"))
    joined = people.join(added, "pessoa_id", "left")
    merged = F.when(F.col("_new").isNull(), F.col("historico")).otherwise(
        F.concat(F.coalesce("historico", F.array().cast(f"array<{_GRADE}>")), F.col("_new").cast(f"array<{_GRADE}>")))
    return joined.select(*[merged.alias(c) if c == "historico" else F.col(c) for c in people.columns])


def append_enrolments(classes: DataFrame, batch: DataFrame) -> DataFrame:
    """Appends a batch of enrolments (``turma_id, aluno_id, seq``) to the classes' lists, in order."""
    added = batch.groupBy("turma_id").agg(F.collect_list(F.struct("seq", "aluno_id")).alias("_p")).select(
        "turma_id", _ordered_values("_p", "aluno_id").alias("_new"))
    joined = classes.join(added, "turma_id", "left")
    merged = F.when(F.col("_new").isNull(), F.col("alunos")).otherwise(
        F.concat(F.coalesce("alunos", F.array().cast("array<bigint>")), F.col("_new")))
    return joined.select(*[merged.alias(c) if c == "alunos" else F.col(c) for c in classes.columns])


def append_links(links: DataFrame, batch: DataFrame) -> DataFrame:
    """Ordered link tables (course to teachers, course to classes) grow by appending rows that
    carry their own ``seq``; readers sort by it."""
    return links.unionByName(batch.select(*links.columns))


def course_links(classes: DataFrame, value: str) -> DataFrame:
    """``curso, valor, seq``: the teachers (``professor_id``) or classes (``turma_id``) of each course, in class order."""
    return classes.where(F.col("curso.codigo").isNotNull() & F.col(value).isNotNull()).select(
        F.col("curso.codigo").alias("curso"), F.col(value).alias("valor"), F.col("turma_id").alias("seq"))


def changed_lists(people: DataFrame, classes: DataFrame, teachers: DataFrame, attached: DataFrame) -> DataFrame:
    """The register's ordered lists as rows: ``LISTA, DONO, POSICAO`` (from 1) and ``VALOR``.

    Lists are each student's grades (course and grade), each class's students, and each course's teachers and
    classes. One list is bounded by one student, class or course."""
    def listed(df: DataFrame, name: str, owner: str, items: F.Column, value) -> DataFrame:
        return (df.select(F.lit(name).alias("LISTA"), F.col(owner).cast("string").alias("DONO"), F.posexplode(items).alias("p", "v"))
                .select("LISTA", "DONO", (F.col("p") + 1).alias("POSICAO"), value(F.col("v")).alias("VALOR")))

    def linked(links: DataFrame, name: str) -> DataFrame:
        lists = links.groupBy("curso").agg(F.sort_array(F.collect_list(F.struct("seq", "valor"))).alias("l"))
        return listed(lists, name, "curso", F.col("l"), lambda v: v["valor"].cast("string"))

    grades = listed(people, "notas", "pessoa_id", F.col("historico"),
                    lambda v: F.concat_ws(": ", v["curso"], v["nota_final"].cast("string")))
    students = listed(classes, "alunos", "turma_id", F.col("alunos"), lambda v: v.cast("string"))
    return (grades.unionByName(students).unionByName(linked(teachers, "professores")).unionByName(linked(attached, "turmas")))


def grade_stats(people: DataFrame) -> DataFrame:
    entries = (people.where(F.col("papel") == STUDENT)
               .select("pessoa_id", F.explode("historico").alias("g"))
               .select("pessoa_id", F.trim("g.curso").alias("CURSO"), "g.nota_final")
               .where(F.col("CURSO").isNotNull()))
    return entries.groupBy("CURSO").agg(
        F.count(F.lit(1)).alias("ENTRADAS"), F.count("nota_final").alias("NOTAS"),
        F.avg("nota_final").alias("MEDIA"), F.count_distinct("pessoa_id").alias("ALUNOS"))


def class_load(classes: DataFrame) -> DataFrame:
    taught = classes.where(F.col("professor_id").isNotNull())
    per_teacher = taught.groupBy("professor_id").agg(
        F.count(F.lit(1)).alias("TURMAS"),
        F.count(F.when(F.col("ativa"), 1)).alias("ATIVAS"),
        F.count("closed_seq").alias("FECHADAS"),
        F.coalesce(F.sum(F.size(F.filter("alunos", lambda x: x.isNotNull()))), F.lit(0)).alias("MATRICULAS"))
    students = (taught.select("professor_id", F.explode("alunos").alias("aluno_id"))
                .where(F.col("aluno_id").isNotNull()).distinct()
                .groupBy("professor_id").agg(F.count(F.lit(1)).alias("_students")))
    return per_teacher.join(students, "professor_id", "left").select(
        "professor_id", "TURMAS", "ATIVAS", "FECHADAS", F.col("MATRICULAS").cast("bigint").alias("MATRICULAS"),
        F.coalesce("_students", F.lit(0)).alias("ALUNOS"))


def duplicate_enrolments_of(classes: DataFrame) -> DataFrame:
    return (enrolments(classes).groupBy("turma_id", "aluno_id").agg(F.count(F.lit(1)).alias("VEZES"))
            .where(F.col("VEZES") > 1))


def reference_problems(classes: DataFrame, people: DataFrame) -> DataFrame:
    roles = people.select("pessoa_id", "papel")
    students = (classes.select("turma_id", F.explode("alunos").alias("REF_ID"))
                .where(F.col("REF_ID").isNotNull()).distinct()
                .join(roles.withColumnRenamed("pessoa_id", "REF_ID"), "REF_ID", "left")
                .select("turma_id", "REF_ID",
                        F.when(F.col("papel").isNull(), "student_unknown")
                        .when(F.col("papel") != STUDENT, "not_a_student").alias("PROBLEMA")))
    teachers = (classes.select("turma_id", F.col("professor_id").alias("REF_ID"))
                .join(roles.withColumnRenamed("pessoa_id", "REF_ID"), "REF_ID", "left")
                .select("turma_id", "REF_ID",
                        F.when(F.col("REF_ID").isNull(), "teacher_missing")
                        .when(F.col("papel").isNull(), "teacher_unknown")
                        .when(F.col("papel") != TEACHER, "not_a_teacher").alias("PROBLEMA")))
    return students.unionByName(teachers).where(F.col("PROBLEMA").isNotNull())


# ---------------------------------------------------------------------------------------
# Runners


def _people(spark, root):
    return read_table(spark, root, "pessoas")


def _classes(spark, root):
    return read_table(spark, root, "turmas")


def student_transcripts(spark: SparkSession, root: str) -> DataFrame:
    return transcripts(_people(spark, root))


def teacher_history(spark: SparkSession, root: str) -> DataFrame:
    return teacher_courses(_people(spark, root), _classes(spark, root))


def class_rosters(spark: SparkSession, root: str) -> DataFrame:
    return rosters(_classes(spark, root), _people(spark, root))


def flatten_grade_history(spark: SparkSession, root: str) -> DataFrame:
    return grade_records(_people(spark, root))


def timetable_clashes(spark: SparkSession, root: str) -> DataFrame:
    return clashes(read_table(spark, root, "turmas"))


def flatten_enrolments(spark: SparkSession, root: str) -> DataFrame:
    return enrolments(_classes(spark, root))


def course_grade_stats(spark: SparkSession, root: str) -> DataFrame:
    return grade_stats(_people(spark, root))


def teacher_class_load(spark: SparkSession, root: str) -> DataFrame:
    return class_load(_classes(spark, root))


def validate_school_contacts(spark: SparkSession, root: str) -> DataFrame:
    people = _people(spark, root)
    return people.select("pessoa_id", "papel", is_cpf("cpf").alias("CPF_OK"), is_email("email").alias("EMAIL_OK"),
                         is_phone("telefone").alias("PHONE_OK"))


def duplicate_enrolments(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_enrolments_of(_classes(spark, root))


def school_reference_check(spark: SparkSession, root: str) -> DataFrame:
    return reference_problems(_classes(spark, root), _people(spark, root))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB, raw tables registered as views under their own names).

STUDENT_TRANSCRIPTS_SQL = """
SELECT pessoa_id, nome, coalesce(historico, []) AS HISTORICO FROM pessoas WHERE papel = 'aluno'
"""

TEACHER_HISTORY_SQL = """
WITH c AS (SELECT professor_id, curso.nome AS curso, min(closed_seq) AS seq FROM turmas
           WHERE closed_seq IS NOT NULL AND curso.nome IS NOT NULL GROUP BY 1, 2),
l AS (SELECT professor_id, list(curso ORDER BY seq, curso) AS CURSOS FROM c GROUP BY 1)
SELECT p.pessoa_id, p.nome, coalesce(l.CURSOS, []) AS CURSOS
FROM pessoas p LEFT JOIN l ON l.professor_id = p.pessoa_id WHERE p.papel = 'professor'
"""

CLASS_ROSTERS_SQL = """
WITH e AS (SELECT turma_id, unnest(alunos) AS aluno_id, generate_subscripts(alunos, 1) AS seq FROM turmas),
n AS (SELECT e.turma_id, list(p.nome ORDER BY e.seq) AS ALUNOS FROM e JOIN pessoas p ON p.pessoa_id = e.aluno_id
      GROUP BY 1)
SELECT t.turma_id, t.codigo, t.curso.nome AS CURSO, pr.nome AS PROFESSOR, t.horario,
       coalesce(n.ALUNOS, []) AS ALUNOS, CASE WHEN t.ativa THEN 'Ativa' ELSE 'Finalizada' END AS STATUS
FROM turmas t LEFT JOIN pessoas pr ON pr.pessoa_id = t.professor_id LEFT JOIN n ON n.turma_id = t.turma_id
"""

FLATTEN_GRADE_HISTORY_SQL = """
SELECT aluno_id, CAST(SEQ AS INTEGER) AS SEQ, g.curso, g.nota_final FROM (
  SELECT pessoa_id AS aluno_id, unnest(historico) AS g, generate_subscripts(historico, 1) AS SEQ
  FROM pessoas WHERE papel = 'aluno')
"""

FLATTEN_ENROLMENTS_SQL = """
SELECT turma_id, aluno_id, CAST(SEQ AS INTEGER) AS SEQ FROM (
  SELECT turma_id, unnest(alunos) AS aluno_id, generate_subscripts(alunos, 1) AS SEQ FROM turmas)
WHERE aluno_id IS NOT NULL
"""

COURSE_GRADE_STATS_SQL = """
WITH e AS (SELECT pessoa_id, trim(g.curso, ' ') AS CURSO, g.nota_final FROM (
             SELECT pessoa_id, unnest(historico) AS g FROM pessoas WHERE papel = 'aluno')
           WHERE g.curso IS NOT NULL)
SELECT CURSO, count(*) AS ENTRADAS, count(nota_final) AS NOTAS, avg(nota_final) AS MEDIA,
       count(DISTINCT pessoa_id) AS ALUNOS
FROM e GROUP BY 1
"""

TEACHER_CLASS_LOAD_SQL = """
WITH c AS (SELECT professor_id, count(*) AS TURMAS, count(*) FILTER (WHERE ativa) AS ATIVAS,
                  count(closed_seq) AS FECHADAS,
                  CAST(coalesce(sum(len(list_filter(alunos, lambda x: x IS NOT NULL))), 0) AS BIGINT) AS MATRICULAS
           FROM turmas WHERE professor_id IS NOT NULL GROUP BY 1),
s AS (SELECT professor_id, count(DISTINCT a) AS ALUNOS FROM (
        SELECT professor_id, unnest(alunos) AS a FROM turmas WHERE professor_id IS NOT NULL)
      WHERE a IS NOT NULL GROUP BY 1)
SELECT c.professor_id, c.TURMAS, c.ATIVAS, c.FECHADAS, c.MATRICULAS, coalesce(s.ALUNOS, 0) AS ALUNOS
FROM c LEFT JOIN s ON s.professor_id = c.professor_id
"""

DUPLICATE_ENROLMENTS_SQL = """
SELECT turma_id, aluno_id, count(*) AS VEZES FROM (SELECT turma_id, unnest(alunos) AS aluno_id FROM turmas)
WHERE aluno_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
"""

SCHOOL_REFERENCE_CHECK_SQL = """
WITH s AS (SELECT DISTINCT turma_id, a AS REF_ID FROM (SELECT turma_id, unnest(alunos) AS a FROM turmas)
           WHERE a IS NOT NULL)
SELECT s.turma_id, s.REF_ID, CASE WHEN p.pessoa_id IS NULL THEN 'student_unknown' ELSE 'not_a_student' END AS PROBLEMA
FROM s LEFT JOIN pessoas p ON p.pessoa_id = s.REF_ID
WHERE p.pessoa_id IS NULL OR p.papel <> 'aluno'
UNION ALL
SELECT t.turma_id, t.professor_id,
       CASE WHEN t.professor_id IS NULL THEN 'teacher_missing' WHEN p.pessoa_id IS NULL THEN 'teacher_unknown'
            ELSE 'not_a_teacher' END
FROM turmas t LEFT JOIN pessoas p ON p.pessoa_id = t.professor_id
WHERE t.professor_id IS NULL OR p.pessoa_id IS NULL OR p.papel <> 'professor'
"""

TIMETABLE_CLASHES_SQL = """
WITH t AS (SELECT turma_id, professor_id, alunos, string_split(lower(horario), ',') AS parts FROM turmas WHERE ativa),
h AS (SELECT turma_id, professor_id, alunos, trim(parts[-1], ' ') AS HORA,
             list_transform(string_split_regex(array_to_string(parts[:-2], ','), ',| e '), lambda d: trim(d, ' ')) AS dias
      FROM t WHERE len(parts) > 1),
d AS (SELECT turma_id, professor_id, alunos, HORA, unnest(list_distinct(dias)) AS DIA FROM h
      WHERE regexp_full_match(HORA, '([01][0-9]|2[0-3]):[0-5][0-9]')
        AND len(list_filter(dias, lambda d: d NOT IN ('segundas', 'terças', 'quartas', 'quintas', 'sextas', 'sábados', 'domingos'))) = 0),
p AS (SELECT DISTINCT unnest(list_append(coalesce(alunos, []), professor_id)) AS PESSOA, DIA, HORA, turma_id FROM d)
SELECT PESSOA, DIA, HORA, list(turma_id ORDER BY turma_id) AS TURMAS FROM p WHERE PESSOA IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) > 1
"""
