"""School register and contact checks against independent DuckDB statements, plus the
bulk-change operators on small hand-made registers."""

from __future__ import annotations

import pytest

from tessera.plans import contacts, school
from tests.oracle import assert_same, duck

CASES = {
    "validate_contacts": (contacts.validate_contacts, contacts.VALIDATE_CONTACTS_SQL),
    "contact_quality_summary": (contacts.contact_quality_summary, contacts.CONTACT_QUALITY_SUMMARY_SQL),
    "user_identity_clusters": (contacts.user_identity_clusters, contacts.USER_IDENTITY_CLUSTERS_SQL),
    "user_locale_conflicts": (contacts.user_locale_conflicts, contacts.USER_LOCALE_CONFLICTS_SQL),
    "user_segment_snapshot": (contacts.user_segment_snapshot, contacts.USER_SEGMENT_SNAPSHOT_SQL),
    "validate_school_contacts": (school.validate_school_contacts, contacts.VALIDATE_SCHOOL_CONTACTS_SQL),
    "student_transcripts": (school.student_transcripts, school.STUDENT_TRANSCRIPTS_SQL),
    "teacher_history": (school.teacher_history, school.TEACHER_HISTORY_SQL),
    "timetable_clashes": (school.timetable_clashes, school.TIMETABLE_CLASHES_SQL),
    "class_rosters": (school.class_rosters, school.CLASS_ROSTERS_SQL),
    "flatten_grade_history": (school.flatten_grade_history, school.FLATTEN_GRADE_HISTORY_SQL),
    "flatten_enrolments": (school.flatten_enrolments, school.FLATTEN_ENROLMENTS_SQL),
    "course_grade_stats": (school.course_grade_stats, school.COURSE_GRADE_STATS_SQL),
    "teacher_class_load": (school.teacher_class_load, school.TEACHER_CLASS_LOAD_SQL),
    "duplicate_enrolments": (school.duplicate_enrolments, school.DUPLICATE_ENROLMENTS_SQL),
    "school_reference_check": (school.school_reference_check, school.SCHOOL_REFERENCE_CHECK_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    job, sql = CASES[name]
    assert_same(job(spark, root), duck(root), sql)


def test_contact_rules_on_edge_cases(spark):
    # Made-up contact values for the test, including malformed ones.
    rows = [("000.000.001-00", "a.b+c@example.com", "(11) 90000-0002"),
            ("000.000.001-00x", "a@example", "(11) 3000-0002"),
            ("00000000100", "é@example.com", "(11)90000-0002"),
            ("x000.000.001-00", "a@example.c", "5511900000002"),
            ("١٢٣.٤٥٦.٧٨٩-٠٠", "a@b.co\n", "(11) 90000-0002\n"),
            (None, None, None)]
    df = spark.createDataFrame(rows, "cpf string, email string, phone string")
    got = [tuple(r) for r in df.select(*contacts.contact_flags(df, "cpf", "email", "phone")).collect()]
    assert got == [(True, True, True), (True, False, True), (False, False, False), (False, False, False),
                   (True, True, True), (False, False, False)]


def test_first_names_and_phones(spark):
    from tessera.functions.text import first_name, normalize_phone
    names = spark.createDataFrame([("MARIA silva",), ("éRICA",), ("ANA-MARIA x",), (None,), ("",), (" ana lima",),
                                   ("   ",)], "n string")
    got = [tuple(r) for r in names.select(first_name("n"), first_name("n", literal=True)).collect()]
    assert got == [("Maria", "Maria"), ("Érica", "Érica"), ("Ana-maria", "Ana-maria"), ("", ""), ("", ""),
                   ("Ana", " na"), ("", "")]
    phones = spark.createDataFrame([("(11) 90000-0002",), ("(55) 3000-0002",), ("5511900000002",), ("0002",),
                                    ("Não informado",), (None,)], "p string")
    out = [r[0] for r in phones.select(normalize_phone("p")).collect()]
    assert out == ["5511900000002", "555530000002", "5511900000002", None, None, None]
    again = phones.select(normalize_phone("p").alias("p")).select(normalize_phone("p")).collect()
    assert [r[0] for r in again] == out


def _register(spark):
    # A made-up register: three students, two teachers, three classes (only T1 closed).
    people = spark.createDataFrame(
        [(1, "aluno", "João", [("Inglês Básico", 8.5)]),
         (2, "aluno", "José", [("Inglês Básico", 10.0), ("Matemática", 7.0)]),
         (3, "aluno", "Mário", [("Inglês Básico", 9.0)]),
         (10, "professor", "Maria", None), (11, "professor", "Joana", None)],
        "pessoa_id bigint, papel string, nome string, historico array<struct<curso:string,nota_final:double>>")
    classes = spark.createDataFrame(
        [(100, "T1", ("I", "Inglês", None, 40), 10, "Segundas e Quartas, 18:00", True, None, [1, 2]),
         (101, "T2", ("I", "Inglês", None, 40), 11, "Segundas e Quartas, 18:00", True, None, [3]),
         (102, "T3", ("M", "Matemática", None, 60), 10, "Quintas e Sextas, 18:00", True, None, [2])],
        "turma_id bigint, codigo string, curso struct<codigo:string,nome:string,descricao:string,carga_horaria:int>, "
        "professor_id bigint, horario string, ativa boolean, closed_seq bigint, alunos array<bigint>")
    return people, classes


def test_closing_classes_credits_teachers_once(spark):
    people, classes = _register(spark)
    closures = spark.createDataFrame([(100, 1), (100, 5)], "turma_id bigint, seq bigint")
    closed = school.close(classes, closures)
    twice = school.close(closed, closures)
    assert sorted(map(tuple, closed.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    hist = {r["nome"]: r["CURSOS"] for r in school.teacher_courses(people, closed).collect()}
    assert hist == {"Maria": ["Inglês"], "Joana": []}
    rost = {r["codigo"]: (r["CURSO"], r["PROFESSOR"], r["ALUNOS"], r["STATUS"])
            for r in school.rosters(closed, people).collect()}
    assert rost == {"T1": ("Inglês", "Maria", ["João", "José"], "Finalizada"),
                    "T2": ("Inglês", "Joana", ["Mário"], "Ativa"),
                    "T3": ("Matemática", "Maria", ["José"], "Ativa")}


def test_appends_keep_order_and_repeats(spark):
    people, classes = _register(spark)
    grades = spark.createDataFrame([(3, "Matemática", None, 2), (3, "Inglês Básico", 9.5, 1)],
                                   "aluno_id bigint, curso string, nota_final double, seq bigint")
    hist = {r["pessoa_id"]: [tuple(g) for g in r["HISTORICO"]]
            for r in school.transcripts(school.append_grades(people, grades)).collect()}
    assert hist[3] == [("Inglês Básico", 9.0), ("Inglês Básico", 9.5), ("Matemática", None)]
    assert hist[1] == [("Inglês Básico", 8.5)]
    batch = spark.createDataFrame([(101, 1, 7), (101, 3, 8)], "turma_id bigint, aluno_id bigint, seq bigint")
    out = {r["turma_id"]: r["alunos"] for r in school.append_enrolments(classes, batch).collect()}
    assert out == {100: [1, 2], 101: [3, 1, 3], 102: [2]}


def test_changed_lists_keep_order_and_repeats(spark):
    people = spark.createDataFrame([(1, [("b", 5.0), ("a", None), ("b", 5.0)])],
                                   "pessoa_id long, historico array<struct<curso string, nota_final double>>")
    classes = spark.createDataFrame([(7, ("X",), 4, [9, 3, 9]), (8, ("X",), 4, [])],
                                    "turma_id long, curso struct<codigo string>, professor_id long, alunos array<long>")
    lists = school.changed_lists(people, classes, school.course_links(classes, "professor_id"), school.course_links(classes, "turma_id"))
    assert sorted((r.LISTA, r.DONO, r.POSICAO, r.VALOR) for r in lists.collect()) == [
        ("alunos", "7", 1, "9"), ("alunos", "7", 2, "3"), ("alunos", "7", 3, "9"),
        ("notas", "1", 1, "b: 5.0"), ("notas", "1", 2, "a"), ("notas", "1", 3, "b: 5.0"),
        ("professores", "X", 1, "4"), ("professores", "X", 2, "4"), ("turmas", "X", 1, "7"), ("turmas", "X", 2, "8")]


def test_schedule_texts_and_clashes(spark):
    # Made-up classes; the schedules of the last four can't be read.
    rows = [(1, "Segundas, Quartas e Sextas, 07:30", 9, [1, 2, 2, None], True), (2, " QUARTAS ,07:30 ", 9, [2], True), (3, "quartas, 07:30", 9, [1], False),
            (4, "Sábados e sextas, 07:30", None, [2, 9], True), (5, "sextas,07:3", 9, [2], True), (6, "sextas", 9, [2], True),
            (7, "sextas, feriados, 07:30", 9, [2], True), (8, None, 9, None, True)]
    classes = spark.createDataFrame(rows, "turma_id bigint, horario string, professor_id bigint, alunos array<bigint>, ativa boolean")
    assert {tuple(r) for r in school.timetable(classes).where("turma_id in (2, 4)").collect()} == {
        (2, "quartas", "07:30"), (4, "sábados", "07:30"), (4, "sextas", "07:30")}
    assert sorted(map(tuple, school.clashes(classes).collect())) == [
        (2, "quartas", "07:30", [1, 2]), (2, "sextas", "07:30", [1, 4]), (9, "quartas", "07:30", [1, 2]), (9, "sextas", "07:30", [1, 4])]
