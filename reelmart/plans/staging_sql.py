"""DuckDB SQL reference queries for the staging jobs.

DuckDB normalizes JSON numbers and keeps the first of any duplicate keys, so those cases are tested separately.
"""

from reelmart.model import DOCUMENT_KEYS

_DELIMITERS = (",", ";", "\t", "|")


def _split_six_fields_sql(mark: str) -> str:
    """Build a WHEN clause that splits a line of exactly six fields on the delimiter ``mark``, preserving quotes."""
    pattern = "(?s)^" + f"[{mark}]".join([f'("(?:[^"]|"")*"|[^"{mark}]*)'] * 6) + "$"
    fields = ", ".join(
        f"regexp_extract(line_text, '{pattern}', {group})" for group in range(1, 7)
    )
    return f"WHEN mark = '{mark}' AND regexp_matches(line_text, '{pattern}') THEN [{fields}]"


_UUID = "[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"
_ISO_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_VALUES = f"""list_transform(
    CASE {" ".join(map(_split_six_fields_sql, _DELIMITERS))} END,
    lambda f: nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), ''))"""

CSV_LINES = f"""
    separators AS (
        SELECT file_name, mark FROM revenue_csv_lines, unnest([',', ';', chr(9), '|']) AS marks(mark)
        WHERE line_no = 1 AND line_text = replace('id,date,title,revenue,theaters,distributor', ',', mark)),
    split_lines AS MATERIALIZED (
        SELECT *, {_VALUES} AS v FROM revenue_csv_lines LEFT JOIN separators USING (file_name) WHERE line_no != 1),
    csv_lines AS (
        SELECT file_name, line_no, line_text, lower(v[1]) AS id, try_cast(v[2] AS DATE) AS report_date,
               v[3] AS title, try_cast(v[4] AS BIGINT) AS revenue, try_cast(v[5] AS INT) AS theaters,
               v[6] AS distributor,
               CASE WHEN mark IS NULL THEN 'bad_header'
                    WHEN v IS NULL THEN 'bad_shape'
                    WHEN NOT regexp_full_match(id, '{_UUID}') THEN 'bad_id'
                    WHEN v[2] IS NOT NULL AND (report_date IS NULL OR v[2] < '0001'
                        OR NOT regexp_full_match(v[2], '{_ISO_DATE}')) THEN 'bad_date'
                    WHEN v[4] IS NOT NULL AND (revenue IS NULL OR NOT regexp_full_match(v[4], '-?[0-9]+'))
                        THEN 'bad_revenue'
                    WHEN v[5] IS NOT NULL AND (theaters IS NULL OR NOT regexp_full_match(v[5], '-?[0-9]+'))
                        THEN 'bad_theaters' END AS reason
        FROM split_lines)"""

CLASSIFIED_RESPONSES = """
    judged AS (
        SELECT *, if(json_valid(body_text), body_text, NULL) AS body,
               if(json_type(body, '$.Response') = 'VARCHAR', body ->> '$.Response', NULL) AS answer,
               CASE WHEN status_code IS DISTINCT FROM 200 THEN 'http_error'
                    WHEN body IS NULL THEN 'not_json'
                    WHEN json_type(body) != 'OBJECT' THEN 'not_object'
                    WHEN answer IS DISTINCT FROM 'True' THEN 'refused'
                    ELSE 'accepted' END AS outcome
        FROM film_responses)"""

_STAGED_VALUES = ", ".join(
    f"if(json_type(body, '{path}') IN ('ARRAY', 'OBJECT'), NULL, body ->> '{path}') AS \"{key.lower()}\""
    for key, path in ((key, "/" + key.replace("_", "/")) for key in DOCUMENT_KEYS)
)

_LEAVES = f"""
    RECURSIVE {CLASSIFIED_RESPONSES},
    nodes AS (
        SELECT response_id, outcome, t.* FROM judged, json_tree(body) t WHERE outcome IN ('accepted', 'refused')),
    paths AS (
        SELECT response_id, id, NULL::VARCHAR AS flat_key FROM nodes WHERE parent IS NULL
        UNION ALL
        SELECT n.response_id, n.id, concat_ws('_', p.flat_key, n.key)
        FROM paths p JOIN nodes n ON n.response_id = p.response_id AND n.parent = p.id),
    leaves AS (
        SELECT response_id, outcome, flat_key,
               CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                    ELSE 'number' END AS leaf_type,
               value ->> '$' AS leaf_value
        FROM paths JOIN nodes USING (response_id, id) WHERE type NOT IN ('ARRAY', 'OBJECT')
        QUALIFY row_number() OVER (PARTITION BY response_id, flat_key ORDER BY id DESC) = 1)"""

STAGE_REVENUE_CSV = f"""
    WITH {CSV_LINES}
    SELECT id, report_date, title, revenue, theaters, distributor FROM csv_lines WHERE reason IS NULL"""

CSV_REJECTS = f"WITH {CSV_LINES} SELECT file_name, line_no, reason, line_text FROM csv_lines WHERE reason IS NOT NULL"

STAGE_FILM_DOCUMENTS = f"""
    WITH {CLASSIFIED_RESPONSES} SELECT response_id, {_STAGED_VALUES} FROM judged WHERE outcome = 'accepted'"""

RESPONSE_TRIAGE = f"""
    WITH {CLASSIFIED_RESPONSES}
    SELECT response_id, outcome, if(json_type(body, '$.Error') = 'VARCHAR', body ->> '$.Error', NULL) AS error_text
    FROM judged"""

FLATTEN_JSON_LEAVES = (
    f"WITH {_LEAVES} SELECT response_id, flat_key, leaf_type, leaf_value FROM leaves"
)

DOCUMENT_KEY_DRIFT = f"""
    WITH {_LEAVES}
    SELECT flat_key, flat_key IN {DOCUMENT_KEYS} AS is_expected, count(response_id) AS present,
           (SELECT count(*) FROM judged WHERE outcome = 'accepted') - count(response_id) AS absent,
           min(response_id) AS first_response_id
    FROM (FROM leaves WHERE outcome = 'accepted') FULL JOIN unnest({DOCUMENT_KEYS}) AS e(flat_key) USING (flat_key)
    GROUP BY flat_key"""

TITLE_WORKLIST = """
    SELECT title, row_number() OVER (ORDER BY first_row_no) AS request_no, first_row_no, request_no <= 5 AS in_first_run
    FROM (SELECT title, min(row_no) AS first_row_no FROM revenue_reports WHERE title IS NOT NULL GROUP BY ALL)"""

TITLE_REQUEST_STATUS = f"""
    WITH {CLASSIFIED_RESPONSES}, said AS (SELECT *, if(status_code = 200, coalesce(answer, ''), '') AS word FROM judged)
    SELECT asked_title, count(*) AS attempts, count(*) FILTER (word NOT IN ('True', 'False')) AS failures,
           CASE WHEN bool_or(word = 'True') THEN 'done' WHEN bool_or(word = 'False') THEN 'not_found'
                ELSE 'retry' END AS request_state,
           first(response_id ORDER BY fetched_at DESC, response_id DESC) FILTER (word = 'True') AS response_id
    FROM said GROUP BY asked_title"""


def _parse_date_sql(widths: tuple[int, int, int], date_format: str) -> str:
    pattern = "|".join(
        f"[{separator}]".join(f"[0-9]{{{width}}}" for width in widths)
        for separator in "-/."
    )
    parsed = f"try_strptime(translate(v[2], '/.', '--'), '{date_format}')::DATE"
    return f"if(regexp_full_match(v[2], '{pattern}') AND year({parsed}) > 0, {parsed}, NULL)"


LOAD_CSV_BY_POSITION = f"""
    WITH tried AS MATERIALIZED (
        SELECT file_name, line_no, mark, {_VALUES} AS v
        FROM revenue_csv_lines, unnest([',', ';', chr(9), '|']) AS marks(mark)),
    separators AS (
        SELECT file_name, mark FROM tried GROUP BY file_name, mark
        QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY -count(v), instr('{"".join(_DELIMITERS)}', mark)) = 1),
    split AS (
        SELECT *, [{_parse_date_sql((4, 2, 2), "%Y-%m-%d")}, {_parse_date_sql((2, 2, 4), "%d-%m-%Y")}, {_parse_date_sql((2, 2, 4), "%m-%d-%Y")}] AS days
        FROM tried JOIN separators USING (file_name, mark) WHERE v IS NOT NULL),
    formats AS (
        SELECT file_name, [count(days[1]), count(days[2]), count(days[3])] AS hits FROM split GROUP BY file_name)
    SELECT file_name, line_no, lower(v[1]) AS id, days[list_position(hits, list_max(hits))] AS report_date,
           v[3] AS title, try_cast(v[4] AS BIGINT) AS revenue, try_cast(v[5] AS INT) AS theaters, v[6] AS distributor
    FROM split JOIN formats USING (file_name)
    WHERE (id IS NULL OR regexp_full_match(id, '{_UUID}')) AND (v[2] IS NULL OR report_date IS NOT NULL)
      AND (v[4] IS NULL OR revenue IS NOT NULL AND regexp_full_match(v[4], '-?[0-9]+'))
      AND (v[5] IS NULL OR theaters IS NOT NULL AND regexp_full_match(v[5], '-?[0-9]+'))"""
