"""Shared fragments of the reference SQL used to test the batch jobs.

The reference queries are written for DuckDB over the tables registered as
views under their own names; tests run them next to the Spark jobs and
compare results. Fragments here are composed into the per-job constants in
the job modules.
"""

# The analysis rows: complete rows, one per (company, link, title, posted
# text), the lowest seq kept.
ANALYSIS_ROWS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY company_name, job_link, job_title, posted_time ORDER BY seq) AS rn
  FROM job_data
  WHERE id IS NOT NULL AND job_title IS NOT NULL AND company_name IS NOT NULL
    AND address IS NOT NULL AND posted_time IS NOT NULL AND job_link IS NOT NULL
) WHERE rn = 1
"""

# The stored posting date: exactly a valid YYYY-MM-DD text, else NULL.
POSTED_DATE_SQL = """(CASE WHEN regexp_full_match(posted_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND posted_time NOT LIKE '0000%' THEN CAST(try_strptime(posted_time, '%Y-%m-%d') AS DATE) END)"""

# The default job-field rules as a CASE expression over job_title.
CATEGORY_SQL = """(CASE
  WHEN regexp_matches(job_title, '(?i)AI|Machine Learning') THEN 'AI'
  WHEN regexp_matches(job_title, '(?i)data') THEN 'Data'
  WHEN regexp_matches(job_title, '(?i)software|developer|full stack') THEN 'Software Development'
  WHEN regexp_matches(job_title, '(?i)backend|cloud|devops') THEN 'Backend & Cloud'
  WHEN regexp_matches(job_title, '(?i)database|sql|nosql') THEN 'Database & SQL'
  WHEN regexp_matches(job_title, '(?i)network|system|admin') THEN 'Network & System'
  WHEN regexp_matches(job_title, '(?i)android|ios|mobile') THEN 'Mobile Development'
  WHEN regexp_matches(job_title, '(?i)product|business') THEN 'Business & Product'
  WHEN regexp_matches(job_title, '(?i)intern|fresher|associate') THEN 'Internship & Entry-Level'
  ELSE 'Other' END)"""

# The link without query string or fragment.
BASE_LINK_SQL = "regexp_extract(job_link, '^[^?#]*', 0)"

# Message payloads as text with their JSON status, one row per message.
MESSAGE_PAYLOADS_SQL = """
SELECT *, coalesce(json_valid(txt), false) AS is_json,
       CASE WHEN coalesce(json_valid(txt), false) THEN json_type(txt) = 'OBJECT' ELSE false END AS is_object
FROM (SELECT *, try(decode(value)) AS txt FROM job_messages)
"""


def payload_field_sql(field: str) -> str:
    """One decoded posting field of a payload row."""
    return f"CASE WHEN is_object THEN json_extract_string(txt, '$.\"{field}\"') END"


# A relative phrase: ASCII digits, ASCII blanks, unit, optional s, blanks, ago.
PHRASE_REGEX_SQL = "'^([0-9]+)[ \\t\\n\\r\\f\\x0B]*(day|week|month|year)s?[ \\t\\n\\r\\f\\x0B]*ago'"
