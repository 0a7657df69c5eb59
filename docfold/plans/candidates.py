"""Jobs over all that is known of candidates and users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.operators import candidates, overview, resumes
from docfold.operators.signups import accepted, classify_signups
from docfold.plans.collection import profile_docs
from docfold.plans.people import explode_people
from docfold.plans.resumes import project_personal, project_skills, resume_listing
from docfold.plans.signup_topic import signup_messages
from docfold.workspace import run_dir

WANTED_SKILLS = ["sql", "python", "spark", "kafka", "airflow"]


def assemble_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per résumé file, put together from the rows that its sections give in seven tables."""
    work = run_dir(spark, "candidates")
    resumes.parse_resumes(resume_listing(spark, tables_dir)).write.parquet(work)
    parsed = spark.read.parquet(work)
    return candidates.assemble_candidates({table: resumes.section_rows(parsed, table) for table in resumes.TABLE_NAMES})


def rank_candidates(spark: SparkSession, tables_dir: str, wanted: list[str] = WANTED_SKILLS) -> DataFrame:
    """Rank all résumés that list a wanted tech skill."""
    return candidates.rank_candidates(project_skills(spark, tables_dir), wanted)


def user_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each user name, its records in every source and the contact data of its latest sign-up."""
    signups = accepted(classify_signups(signup_messages(spark, tables_dir)))
    return overview.user_overview({
        "signups": overview.contact_records(signups),
        "documents": profile_docs(spark, tables_dir).select(F.col("personal_info.Name").alias("name")),
        "resumes": project_personal(spark, tables_dir).select(F.col("Name").alias("name")),
        "people": explode_people(spark, tables_dir).select("name"),
    }, latest="signups")
