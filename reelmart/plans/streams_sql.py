"""DuckDB SQL reference queries for the final output of each streaming job, computed over the entire feed."""

from reelmart.plans.common_sql import NEW_MEMBERS, REPORTS, title_key_sql
from reelmart.plans.loading_sql import LOAD_REVENUE_FACT
from reelmart.plans.staging_sql import CSV_LINES

STREAM_CSV_LANDING = f"""
    WITH {CSV_LINES}
    SELECT file_name, file_name IN (SELECT file_name FROM separators) AS readable,
           count(line_no) - count(reason) AS staged_lines, count(reason) AS rejected_lines,
           coalesce(sum(revenue) FILTER (reason IS NULL), 0)::BIGINT AS staged_revenue
    FROM (SELECT DISTINCT file_name FROM revenue_csv_lines) LEFT JOIN csv_lines USING (file_name) GROUP BY file_name"""

STREAM_FACT_LOAD = LOAD_REVENUE_FACT

# Multiple micro-batches produce the same sets of names and ids, but the name-to-id mapping may differ.
MEMBERS_AFTER_ONE_BATCH = f"""
    WITH {NEW_MEMBERS} SELECT list_name AS dimension_name, member_id, member_name FROM new_members"""

STREAM_DAILY_TOTALS = """
    WITH counted AS (
        SELECT *, received_at::DATE - report_date > 7 AS late FROM revenue_reports
        WHERE id IS NOT NULL AND report_date IS NOT NULL AND revenue IS NOT NULL AND distributor IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_no) = 1)
    SELECT report_date, distributor, count(*) AS reports, sum(revenue)::BIGINT AS total_revenue,
           count(*) FILTER (late) AS late_reports, coalesce(sum(revenue) FILTER (late), 0)::BIGINT AS late_revenue
    FROM counted GROUP BY ALL"""

STREAM_TOP_TITLES = """
    WITH counted AS (
        SELECT *, date_trunc('week', report_date)::DATE AS week_start FROM revenue_reports
        WHERE id IS NOT NULL AND report_date IS NOT NULL AND title IS NOT NULL AND revenue IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_no DESC) = 1)
    SELECT week_start, (row_number() OVER (PARTITION BY week_start ORDER BY sum(revenue) DESC, title))::INT AS rank_no,
           title, sum(revenue)::BIGINT AS total_revenue
    FROM counted GROUP BY week_start, title QUALIFY rank_no <= 10"""

STREAM_REPORTS_AWAIT_DOCUMENTS = f"""
    WITH firsts AS (
        SELECT {title_key_sql("title")} AS title_key, fetched_at, doc_no FROM film_documents
        QUALIFY row_number() OVER (PARTITION BY title_key ORDER BY fetched_at, doc_no) = 1)
    SELECT row_no, doc_no,
           CASE WHEN doc_no IS NULL THEN 'expired' WHEN fetched_at <= received_at THEN 'ready' ELSE 'waited' END
               AS match_state
    FROM {REPORTS} LEFT JOIN firsts ON title_key = {title_key_sql("title")} AND fetched_at <= received_at + INTERVAL 720 HOUR
    WHERE title IS NOT NULL"""
