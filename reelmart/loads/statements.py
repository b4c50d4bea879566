"""Execute user-supplied INSERT, UPDATE and DELETE statements, each one atomically.

Spark cannot modify Parquet rows in place, so each statement is split into clauses and rewritten as a query for
the rows to remove and the rows to add. These are validated against the table's constraints and then swapped.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable, Iterator, Mapping
from typing import Any, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from reelmart.model import TABLES_BY_NAME
from reelmart.operators.reshape import align_to_schema
from reelmart.runtime import materialize, short_lived_scratch
from reelmart.schema import TableSpec
from reelmart.sources.tables import ROW_LOCATION_COLUMN
from reelmart.warehouse import Warehouse

log = logging.getLogger(__name__)

_TARGET = r"`?(?P<table>\w+)`?"
_ALIAS = r"(?:\s+(?:AS\s+)?(?!SET\b|WHERE\b)(?P<alias>\w+))?"
_WHERE = r"(?:\s*\bWHERE\b(?P<condition>.+?))?"
_STATEMENT_PATTERNS = {
    "insert": rf"INSERT\s+INTO\s+{_TARGET}\b(?P<query>.+?)",
    "update": rf"UPDATE\s+{_TARGET}{_ALIAS}\s+SET\b(?P<assignments>.+?){_WHERE}",
    "delete": rf"DELETE\s+FROM\s+{_TARGET}{_ALIAS}{_WHERE}",
}
_QUOTES_AND_COMMENTS = r"""(?s)'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|--[^\n]*|/\*.*?\*/"""


class StatementResult(NamedTuple):
    """Result of a statement. ``matched_rows`` counts the targeted rows, even if ``error`` is set."""

    table: TableSpec | None
    matched_rows: int | None
    error: Exception | None


def execute(
    warehouse: Warehouse, statement: str, parameters: Mapping[str, Any] | None = None
) -> int:
    """Execute one statement and return the matched row count. On failure, raise without modifying any data."""
    (result,) = execute_statements(warehouse, [statement], parameters)
    if result.error:
        raise result.error
    return result.matched_rows


def execute_statements(
    warehouse: Warehouse,
    statements: Iterable[str],
    parameters: Mapping[str, Any] | None = None,
) -> Iterator[StatementResult]:
    """Execute statements in order and yield each result, continuing after rejected or failed statements.

    A statement is rejected if it would violate a not-null, uniqueness (key or name) or foreign key constraint,
    including by removing a referenced row. An update is validated only on the columns it sets, so existing
    violations in other columns are ignored. Conditions and values may use subqueries and ``:name`` parameters.
    """
    for statement in statements:
        table = matched_count = error = None
        try:
            with short_lived_scratch():
                dml = _DmlStatement(warehouse, statement, parameters)
                table = dml.spec
                rows = materialize(dml.targets())
                if matched_count := rows.count():
                    dml.apply(rows)
        except (ValueError, PySparkException, Py4JJavaError) as exc:
            log.warning("not applied: %s: %s", " ".join(statement.split()), exc)
            error = exc
        yield StatementResult(table, matched_count, error)


class _DmlStatement:
    def __init__(
        self, warehouse: Warehouse, statement: str, parameters: Mapping[str, Any] | None
    ):
        self._warehouse = warehouse
        self._parameters = parameters
        self._kind, self._clauses = _clauses(statement)
        if (table_name := self._clauses["table"].lower()) not in TABLES_BY_NAME:
            raise ValueError(f"the warehouse has no table {table_name}")
        self.spec = TABLES_BY_NAME[table_name]

    def targets(self) -> DataFrame:
        """Return the rows to insert, or the rows to update or delete along with their row locations."""
        if self._kind == "insert":
            return self._inserted()
        stored_rows = self._warehouse.table(self.spec).located()
        if self._kind == "update":
            # Resolve the new values eagerly so an invalid SET clause fails even if no row matches.
            self._updated(stored_rows)
        return self._select("*", stored_rows, self._clauses.get("condition", "true"))

    def apply(self, rows: DataFrame) -> None:
        warehouse, spec = self._warehouse, self.spec
        if self._kind == "insert":
            warehouse.append(spec, rows)
            return
        unmatched_rows = (
            warehouse.table(spec)
            .located()
            .join(rows.select(ROW_LOCATION_COLUMN), ROW_LOCATION_COLUMN, "left_anti")
            .drop(ROW_LOCATION_COLUMN)
        )
        replacements = spec.stored.empty(warehouse.spark)
        changed_columns = spec.key
        if self._kind == "update":
            replacements = materialize(self._updated(rows))
            changed_columns = self._assignments()
            warehouse.validate(
                spec, replacements, beside=unmatched_rows, columns=changed_columns
            )
        if set(spec.key).intersection(changed_columns):
            warehouse.validate_removal(
                spec, rows, unmatched_rows.unionByName(replacements)
            )
        warehouse.swap(spec, rows, replacements)

    def _inserted(self) -> DataFrame:
        prefix_match = re.match(
            r"(?i)`?\s*(?:(BY\s+NAME)\b|\((?!\s*SELECT\b)([\w`\s,]+)\))?",
            self._clauses["query"],
        )
        rows = self._warehouse.sql(
            self._clauses["query"][prefix_match.end() :], self._parameters
        )
        by_name, column_list = prefix_match.groups()
        column_names = (
            rows.columns
            if by_name
            else re.findall(r"\w+", column_list) if column_list else self.spec.columns
        )
        return align_to_schema(rows.toDF(*column_names), self.spec.columns)

    def _assignments(self) -> dict[str, str]:
        set_clause = self._clauses["assignments"]
        parts = [
            set_clause[slice(*match.span())].partition("=")
            for match in re.finditer("[^,]+", _mask_sql(set_clause))
        ]
        assignments = {
            _mask_sql(name).strip().strip("`").lower(): value
            for name, _, value in parts
        }
        if (
            len(assignments) < len(parts)
            or assignments.keys() - self.spec.columns.keys()
        ):
            raise ValueError(f"SET must name columns of {self.spec.name}, each once")
        return assignments

    def _updated(self, rows: DataFrame) -> DataFrame:
        assignments = self._assignments()
        columns = self.spec.stored.columns
        select_exprs = (
            f"CAST(({assignments.get(name, name)}\n) AS {data_type}) AS {name}"
            for name, data_type in columns.items()
        )
        return self._select(", ".join(select_exprs), rows, "true")

    def _select(self, columns: str, rows: DataFrame, condition: str) -> DataFrame:
        query = f"SELECT {columns} FROM changed_table AS {self._clauses.get('alias', self.spec.name)}"
        return self._warehouse.sql(
            f"{query} WHERE ({condition}\n)", self._parameters, changed_table=rows
        )


def _clauses(statement: str) -> tuple[str, dict[str, str]]:
    for statement_type, pattern in _STATEMENT_PATTERNS.items():
        if match := re.fullmatch(rf"(?is)\s*{pattern}[\s;]*", _mask_sql(statement)):
            return statement_type, {
                name: statement[slice(*match.span(name))]
                for name in match.groupdict()
                if match[name]
            }
    raise ValueError("expected INSERT INTO, UPDATE or DELETE FROM")


def _mask_sql(sql: str) -> str:
    """Blank out comments and mask string literals and parenthesized text, preserving character offsets."""
    sql = re.sub(
        _QUOTES_AND_COMMENTS,
        lambda match: ("'" if match[0][0] in "'\"" else " ") * len(match[0]),
        sql,
    )
    depth, masked_chars = 0, []
    for character in sql:
        depth -= character == ")"
        masked_chars.append("_" if depth else character)
        depth += character == "("
    return "".join(masked_chars)
