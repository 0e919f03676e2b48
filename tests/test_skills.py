"""Skill extraction and context grading on hand-traced descriptions."""

from pyspark.sql import functions as F

from jobsift.operators import skills


def _postings(spark, descs):
    return spark.createDataFrame([("board_a", str(i), d) for i, d in enumerate(descs)],
                                 "source_name string, job_id string, job_description string")


def test_skill_extract(spark):
    descs = ["Python and SQL expertise required", "Postgres, k8s and PowerBI",
             "Apache Spark on S3 with R", "JavaScript and GitHub"]
    got = skills.skill_extract(_postings(spark, descs)).groupBy("job_id").agg(
        F.sort_array(F.collect_list("skill")).alias("s")).collect()
    found = {r["job_id"]: r["s"] for r in got}
    assert found["0"] == ["SQL", "python", "sql"]
    assert found["1"] == ["postgresql"]
    assert found["2"] == ["apache spark", "spark"]
    assert "3" not in found


def test_skill_context_and_category(spark):
    descs = ["Essential knowledge of Python", "Tableau would be a plus",
             "Ideally some exposure to Kafka"]
    rows = skills.job_skill_rows(_postings(spark, descs)).orderBy("job_id").collect()
    got = [(r["skill"], r["importance_level"], r["proficiency_level"], r["category"]) for r in rows]
    assert got == [("python", "essential", "intermediate", "programming_languages"),
                   ("tableau", "nice_to_have", "unknown", "bi_analytics"),
                   ("kafka", "preferred", "basic", "data_ml")]
    assert all(r["matched_pattern"] is None for r in rows)


def test_categories_are_case_sensitive(spark):
    df = spark.createDataFrame([("SQL",), ("sql",), ("kubernetes",)], "skill string")
    got = [r[1] for r in skills.skill_categorize(df).collect()]
    assert got == ["programming_languages", "databases", "uncategorized"]


def test_levels_need_whole_words(spark):
    """Words inside other words grade nothing."""
    rows = skills.skill_context(_postings(spark, [
        "We use git and Java. Senior digital lead, preferably JavaScript.",
        "Must have Python. Tableau is welcome", "Deep knowledge of Spark is required"])).collect()
    got = {(r["job_id"], r["skill"]): (r["importance_level"], r["proficiency_level"]) for r in rows}
    assert got["0", "git"] == got["0", "java"] == ("unknown", "unknown")
    assert got["1", "python"] == ("essential", "unknown") and got["1", "tableau"] == ("nice_to_have", "unknown")
    assert got["2", "spark"] == ("essential", "expert")


def test_texts_are_searched_once(spark):
    """A posting without skills must not cost every other posting a second search."""
    found = skills.skill_extract(_postings(spark, ["Python", "None at all"]))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Filter" not in plan[plan.index("Generate"):]
    assert [r["job_id"] for r in found.collect()] == ["0"]


def test_levels_with_a_term_that_ends_sentences(spark):
    rows = skills.skill_context(_postings(spark, ["Must know Node.js. Git is a plus", "Git! Node.js required"]),
                                groups={"tools": ("node.js", "git")}, aliases={}).collect()
    got = {(r["job_id"], r["skill"]): r["importance_level"] for r in rows}
    assert got == {("0", "node.js"): "essential", ("0", "git"): "nice_to_have",
                   ("1", "git"): "unknown", ("1", "node.js"): "essential"}


def test_terms_of_several_words_and_marks(spark):
    groups = {"all": ["node.js", "data lake", "café", "lake"]}
    rows = skills.skill_extract(_postings(spark, ["Node.js and a data lake", "nodexjs, data  lake, CAFÉ", "lakes, data_lake"]),
                                groups=groups, aliases={}).collect()
    assert {(r["job_id"], r["skill"]) for r in rows} == {
        ("0", "node.js"), ("0", "data lake"), ("0", "lake"), ("1", "lake"), ("1", "café")}


def test_texts_are_dealt_to_several_tasks_per_core(spark):
    """However small the texts are, no core is left with one long task."""
    rows = skills.skill_context(_postings(spark, ["Python"] * 50))
    assert rows.rdd.getNumPartitions() > spark.sparkContext.defaultParallelism


def test_level_words_are_first_sought_plainly(spark):
    """Patterns around a skill take long, so they are tried only where a word of the level occurs."""
    plan = skills.skill_context(_postings(spark, ["Python"]))._jdf.queryExecution().optimizedPlan().toString()
    assert "beneficial)" in plan and "awareness)" in plan
