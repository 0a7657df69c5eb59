"""Schemas of the tables the jobs write.

Every column is a string, as the loaders receive it; dates and numbers are
never parsed.  ``Possition`` and ``discription`` are the established column
names of the works and projects tables and are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType()) for n in names]


SIGNUP_TABLE_SCHEMA = T.StructType(_strings("Name", "Age", "DOB", "Email", "Phone", "signup_at", "input_file_name"))

PERSONAL_SCHEMA = T.StructType(_strings("Name", "Age", "DOB", "Email", "Phone", "input_file_name"))
LOCATION_SCHEMA = T.StructType(_strings("address", "postalcode", "city", "CountryCode", "input_file_name"))
EDUCATION_SCHEMA = T.StructType(
    _strings("area", "studyType", "institution", "startDate", "endDate", "score", "input_file_name")
)
SOFT_SKILL = T.StructType(_strings("Englishspeaking", "Englishwriting", "Leadership"))
TECH_SKILL = T.StructType(_strings("Skill", "Rating"))
SKILLS_SCHEMA = T.StructType(
    [
        T.StructField("Softskills", T.ArrayType(SOFT_SKILL)),
        T.StructField("Techskills", T.ArrayType(TECH_SKILL)),
        T.StructField("input_file_name", T.StringType()),
    ]
)
WORKS_SCHEMA = T.StructType(_strings("Company_Name", "Possition", "Start_date", "EndDate", "input_file_name"))
CERTIFICATE = T.StructType(_strings("name", "date", "issuer"))
CERTIFICATES_SCHEMA = T.StructType(
    [T.StructField("Certificates", T.ArrayType(CERTIFICATE)), T.StructField("input_file_name", T.StringType())]
)
PROJECT = T.StructType(_strings("Project_name", "discription", "role"))
PROJECTS_SCHEMA = T.StructType(
    [T.StructField("Projects", T.ArrayType(PROJECT)), T.StructField("input_file_name", T.StringType())]
)

RESUME_TABLE_SCHEMAS = {
    "personal": PERSONAL_SCHEMA,
    "location": LOCATION_SCHEMA,
    "education": EDUCATION_SCHEMA,
    "skills": SKILLS_SCHEMA,
    "works": WORKS_SCHEMA,
    "certificates": CERTIFICATES_SCHEMA,
    "projects": PROJECTS_SCHEMA,
}
