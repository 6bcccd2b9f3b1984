"""Jobs over uploaded request files and the creator features they name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propensio.operators import joins
from propensio.session import write_report
from propensio.sources import requests
from propensio.sources.tables import read_table

# Cleaned lines: one trailing CR removed, '=' read as ','; the header's field positions.
_LINES_CTE = """
cleaned AS (
  SELECT upload_id, line_no,
         replace(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, '=', ',') AS text
  FROM request_lines
),
heads AS (
  SELECT upload_id,
         coalesce(list_position(string_split(text, ','), 'channel_id'), 0) AS id_pos,
         coalesce(list_position(string_split(text, ','), 'campaign'), 0) AS campaign_pos
  FROM cleaned WHERE line_no = 1
),
parsed AS (
  SELECT c.upload_id, c.line_no,
         string_split(c.text, ',')[h.id_pos] AS channel_id,
         CASE WHEN h.campaign_pos > 0 THEN string_split(c.text, ',')[h.campaign_pos] END AS campaign
  FROM cleaned c JOIN heads h ON c.upload_id = h.upload_id
  WHERE c.line_no > 1 AND c.text <> '' AND h.id_pos > 0
)"""

PARSE_REQUEST_LINES_SQL = f"WITH {_LINES_CTE}\nSELECT upload_id, line_no, channel_id, campaign FROM parsed"


def parse_request_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per data line of each valid upload: id and campaign kept as text.

    Invalid uploads are written to the report ``invalid_uploads``.
    """
    lines = read_table(spark, tables_dir, "request_lines")
    write_report(requests.invalid_uploads(lines), "invalid_uploads")
    return requests.parse_request_lines(lines)


REQUEST_UPLOAD_REPORT_SQL = f"""
WITH {_LINES_CTE},
uploads AS (
  SELECT upload_id, COUNT(*) AS n_lines, COUNT(*) FILTER (WHERE line_no > 1 AND text = '') AS n_blank
  FROM cleaned GROUP BY 1
),
known AS (SELECT DISTINCT channel_id FROM creator_features),
req AS (
  SELECT p.upload_id, COUNT(*) AS n_requests, COUNT(k.channel_id) AS n_matched
  FROM parsed p LEFT JOIN known k ON p.channel_id = k.channel_id GROUP BY 1
)
SELECT u.upload_id, coalesce(h.id_pos > 0, false) AS valid,
       CAST(u.n_lines AS BIGINT) AS n_lines, CAST(u.n_blank AS BIGINT) AS n_blank,
       CAST(coalesce(r.n_requests, 0) AS BIGINT) AS n_requests,
       CAST(coalesce(r.n_matched, 0) AS BIGINT) AS n_matched,
       CAST(coalesce(r.n_requests, 0) - coalesce(r.n_matched, 0) AS BIGINT) AS n_unmatched
FROM uploads u LEFT JOIN heads h USING (upload_id) LEFT JOIN req r USING (upload_id)
"""


def request_upload_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per upload: validity, line and blank counts, requests and how many have features."""
    lines = read_table(spark, tables_dir, "request_lines")
    return requests.upload_report(lines, read_table(spark, tables_dir, "creator_features"))


LOOKUP_REQUESTED_FEATURES_SQL = f"""
WITH {_LINES_CTE}
SELECT * FROM creator_features f
WHERE f.channel_id IN (SELECT channel_id FROM parsed WHERE channel_id IS NOT NULL)
"""


def lookup_requested_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every creator feature row (all versions) of a creator named in a valid upload."""
    parsed = requests.parse_request_lines(read_table(spark, tables_dir, "request_lines"))
    return joins.lookup_features(read_table(spark, tables_dir, "creator_features"), parsed, "channel_id")


ENRICH_REQUESTS_SQL = f"""
WITH {_LINES_CTE}
SELECT p.upload_id, p.line_no, p.channel_id, p.campaign, f.updated_at, f.ccv_30_d, f.most_played_game,
       f.country, f.language, f.is_weekend_invite, f.is_tipping_panel, f.is_bot_command_usage, f.is_overlay,
       f.is_website_visit, f.is_se_live, f.is_alert_box_fired, f.is_sesp_page_visit, f.is_open_stream_report
FROM parsed p JOIN creator_features f ON p.channel_id = f.channel_id
"""


def enrich_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of a parsed request row and a feature row of the same creator."""
    parsed = requests.parse_request_lines(read_table(spark, tables_dir, "request_lines"))
    return joins.enrich_requests(parsed, read_table(spark, tables_dir, "creator_features"), "channel_id")
