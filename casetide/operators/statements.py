"""Validate LLM-generated SQL statements using Spark's query plans, then execute them.

This module never inspects or rewrites SQL text. Spark parses, analyzes and optimizes each statement,
which runs unmodified if its plans show a read-only query over the allowed tables. Run time and
result size are not visible in a plan, so they are limited during execution. This guards against
faulty or malicious model output, but is not a substitute for access controls on the data.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, ParseException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, octet_length, when

from casetide.functions.documents import to_json_object
from casetide.operators.deadlines import deadline
from casetide.operators.joins import join_lookup
from casetide.operators.parts import Parts

MAX_RESULT_ROWS = 5

# Block direct file reads, config substitution and broadcast hints. Invalid arithmetic returns null.
_SESSION_SETTINGS = {
    "spark.sql.optimizer.disableHints": "true",
    "spark.sql.runSQLOnFiles": "false",
    "spark.sql.variable.substitute": "false",
    "spark.sql.ansi.enabled": "false",
}
# Tasks do not check for cancellation inside a hash join loop. These settings force sort-merge
# joins instead, and read keys with many matches through a buffer that does check.
_INTERRUPTIBLE_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.sortMergeJoinExec.buffer.in.memory.threshold": "16",
    "spark.sql.cartesianProductExec.buffer.in.memory.threshold": "16",
}
# Up to this many lookup joins cannot fan out enough to need the interruptible join settings.
_MAX_SAFE_JOINS = 3
# A short single-task query does not benefit from AQE or a detailed plan description.
_SINGLE_TASK_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}
_INHERITED_SETTINGS = ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone")
# Spark SQL functions that can call arbitrary Java methods.
_REFLECTION_FUNCTIONS = ("reflect", "try_reflect", "java_method")
# Leaf plan nodes that only read data defined in the statement itself.
_LITERAL_SOURCES = (
    "OneRowRelation",
    "LocalRelation",
    "ResolvedInlineTable",
    "CTERelationRef",
)
# Unary plan nodes that only operate on their child's rows.
_SIMPLE_PLAN_NODES = {
    "Aggregate",
    "Expand",
    "Filter",
    "GlobalLimit",
    "LocalLimit",
    "Offset",
    "Project",
    "Repartition",
    "Sort",
    "Window",
    "WindowGroupLimit",
}


@dataclass(frozen=True)
class StatementLimits:
    """Per-statement limits: timeout in seconds and maximum result row size in bytes."""

    seconds: float = 60.0
    row_bytes: int = 2**16


class StatementRejection(Exception):
    """Raised when a statement fails validation and must not be executed."""


def create_restricted_session(spark: SparkSession) -> SparkSession:
    """Create a session on the same cluster without the caller's temp views or Java reflection."""
    session = spark.newSession()
    inherited_settings = {name: spark.conf.get(name) for name in _INHERITED_SETTINGS}
    for name, value in (inherited_settings | _SESSION_SETTINGS).items():
        session.conf.set(name, value)
    state = session._jsparkSession.sessionState()
    for name in _REFLECTION_FUNCTIONS:
        state.functionRegistry().dropFunction(
            state.sqlParser().parseFunctionIdentifier(name)
        )
    return session


class StatementRunner:
    """Thread-safe SQL runner for a set of tables in a session from ``create_restricted_session``.

    ``lookups`` names the small lookup tables, which may be joined on any condition.
    """

    def __init__(
        self,
        session: SparkSession,
        tables: Mapping[str, DataFrame],
        lookups: Collection[str] = (),
        limits: StatementLimits = StatementLimits(),
    ):
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
        self._session = session
        self._names = set(tables)
        self._limits = limits
        cloned_session = session._jsparkSession.cloneSession()
        self._wary_session = SparkSession(session.sparkContext, cloned_session)
        for name, value in _INTERRUPTIBLE_JOIN_SETTINGS.items():
            self._wary_session.conf.set(name, value)
        # Use new sessions because replacing a view in a clone would uncache the full table.
        self._part_session = create_restricted_session(session)
        self._task_session = create_restricted_session(session)
        for name, value in _SINGLE_TASK_SETTINGS.items():
            self._task_session.conf.set(name, value)
        self._part_scans: list[tuple[JavaObject, int]] = []
        self._lookup_scans = [
            scan for name in lookups for scan in _get_leaf_nodes(tables[name])
        ]
        self._parser = session._jsparkSession.sessionState().sqlParser()
        self._join_keys = getattr(
            session._jvm, "org.apache.spark.sql.catalyst.planning.ExtractEquiJoinKeys"
        )
        expressions = session._jvm.org.apache.spark.sql.catalyst.expressions
        self._equal_to = expressions.EqualTo
        self._literal = getattr(getattr(expressions, "Literal$"), "MODULE$").apply
        python_utils = session._jvm.PythonUtils
        self._no_arguments = python_utils.toArray([])
        self._as_json = python_utils.toSeq([to_json_object("*").alias("answer")._jc])
        size = octet_length("answer")
        size_checked_columns = when(size <= limits.row_bytes, col("answer")), size
        self._measured = python_utils.toSeq(
            [column._jc for column in size_checked_columns]
        )

    @contextmanager
    def holding(self, parts: Parts, part_no: int | None) -> Iterator[None]:
        """Temporarily cache one partition of the tables for statements that only read from it."""
        cached_tables = parts.read(self._part_session, part_no)
        try:
            for name, df in cached_tables.items():
                df.persist().createOrReplaceTempView(name)
            for name, df in parts.read(self._task_session, part_no).items():
                df.coalesce(1).createOrReplaceTempView(name)
                (scan,) = _get_leaf_nodes(self._task_session.table(name))
                self._part_scans.append((scan, df.columns.index(parts.key)))
            yield
        finally:
            self._part_scans = []
            for df in cached_tables.values():
                df.unpersist()

    def results(self, statement: str, key: str | None = None) -> list[dict]:
        """Run a statement and return its first rows as JSON, or a status record if there are none.

        ``key`` is a key value in the cached partition. The statement runs against that partition
        only if its plan filters to this key; otherwise it runs against the full tables.
        """
        try:
            json_rows = self._answers(statement, key)
        except StatementRejection as rejection:
            return [
                {"statement": statement, "outcome": "refused", "error": str(rejection)}
            ]
        except (PySparkException, Py4JJavaError, TimeoutError, OverflowError) as error:
            return [
                {
                    "statement": statement,
                    "outcome": "failed",
                    "error": _summarize_error(error),
                }
            ]
        return [
            {
                "statement": statement,
                "outcome": "answered",
                "row_no": row_no,
                "answer": json_row,
            }
            for row_no, json_row in enumerate(json_rows, start=1)
        ] or [{"statement": statement, "outcome": "no_rows"}]

    def _answers(self, statement: str, key: str | None) -> list[str]:
        with deadline(self._session.sparkContext, self._limits.seconds):
            rows = self._checked(statement, key).collect()
        max_row_bytes = max((size for _, size in rows), default=0)
        byte_limit = self._limits.row_bytes
        if max_row_bytes > byte_limit:
            raise OverflowError(
                f"a row of the answer has {max_row_bytes} bytes; {byte_limit} are allowed"
            )
        return [json_row for json_row, _ in rows]

    def _checked(self, statement: str, key: str | None) -> DataFrame:
        # Spark executes commands eagerly, so validate the statement with the parser first.
        self._parser.parsePlan(statement)
        try:
            self._parser.parseQuery(statement.rstrip("; \t\r\n"))
            if (result_df := self._from_held_part(statement, key)) is not None:
                return result_df
            result_df = self._first_rows(self._session, statement)
        except ParseException as error:
            raise StatementRejection("only queries may run") from error
        except AnalysisException as error:
            unresolved_function = (error.getMessageParameters() or {}).get(
                "routineName", ""
            )
            if unresolved_function.strip("`").lower() in _REFLECTION_FUNCTIONS:
                raise StatementRejection("Java methods may not be called") from error
            raise
        execution = result_df._jdf.queryExecution()
        self._check_sources(execution.analyzed())
        nodes = _walk_plan(execution.optimizedPlan())
        lookup_join_flags = [
            self._check_join(node, children)
            for node, node_name, children in nodes
            if node_name == "Join"
        ]
        if all(lookup_join_flags) and len(lookup_join_flags) <= _MAX_SAFE_JOINS:
            return result_df
        return self._first_rows(self._wary_session, statement)

    def _from_held_part(self, statement: str, key: str | None) -> DataFrame | None:
        """Return the first rows if the statement only reads this key from one cached table."""
        if key is None or not self._part_scans:
            return None
        try:
            result_df = self._first_rows(self._task_session, statement)
        except AnalysisException:
            return None
        execution = result_df._jdf.queryExecution()
        analyzed_plan = execution.analyzed()
        if (
            analyzed_plan.collectLeaves().size() > 1
            or analyzed_plan.subqueriesAll().nonEmpty()
        ):
            return None
        nodes = list(_iter_simple_nodes(execution.optimizedPlan()))
        if not (
            nodes and nodes[-1][1] == "Filter" and self._keeps_only(nodes[-1][0], key)
        ):
            return None
        # The order of tied groups depends on the shuffle, so the shuffle must be preserved.
        if any(_is_grouping_node(*entry) for entry in nodes):
            return self._first_rows(self._part_session, statement)
        return result_df

    def _keeps_only(self, filter_node: JavaObject, key: str) -> bool:
        """Return whether a filter reads a cached partition and restricts it to ``key``."""
        source = filter_node.child()
        for scan, key_index in self._part_scans:
            if source.sameResult(scan):
                key_predicate = self._equal_to(
                    source.output().apply(key_index), self._literal(key)
                )
                return filter_node.constraints().contains(key_predicate)
        return False

    def _first_rows(self, session: SparkSession, statement: str) -> DataFrame:
        # Bypass the PySpark wrappers, whose dozens of JVM calls would cause thread contention.
        jdf = session._jsparkSession.sql(statement, self._no_arguments)
        json_jdf = jdf.limit(MAX_RESULT_ROWS).select(self._as_json)
        # A limit at the plan root would be applied on the driver, before row sizes are checked.
        return DataFrame(json_jdf.coalesce(1).select(self._measured), session)

    def _check_sources(self, analyzed_plan: JavaObject) -> None:
        for node, node_name, children in _walk_plan(analyzed_plan):
            if node_name == "ScriptTransformation":
                raise StatementRejection("scripts may not be called")
            is_allowed_view = (
                node_name == "View"
                and node.desc().identifier().unquotedString() in self._names
            )
            if not (children or is_allowed_view or node_name in _LITERAL_SOURCES):
                raise StatementRejection("only the listed tables may be read")

    def _check_join(self, join: JavaObject, sides: list[JavaObject]) -> bool:
        """Reject large cross or non-equi joins, and return whether either side is a lookup."""
        is_lookup_join = any(map(self._reads_only_lookups, sides))
        row_bounds = (side.maxRows() for side in sides)
        has_small_side = any(
            bound.isDefined() and bound.get() <= MAX_RESULT_ROWS for bound in row_bounds
        )
        if self._join_keys.unapply(join).isEmpty() and not has_small_side:
            if join.condition().isEmpty():
                raise StatementRejection(
                    "a join needs a condition, or a side of just a few rows"
                )
            if not is_lookup_join:
                raise StatementRejection("a join of two large tables needs equal keys")
        return is_lookup_join

    def _reads_only_lookups(self, plan: JavaObject) -> bool:
        scans = _seq_to_list(plan.collectLeaves())
        return all(
            scan.nodeName() in _LITERAL_SOURCES
            or any(map(scan.sameResult, self._lookup_scans))
            for scan in scans
        )


def _seq_to_list(sequence: JavaObject) -> list[JavaObject]:
    return [sequence.apply(i) for i in range(sequence.size())]


def _get_leaf_nodes(df: DataFrame) -> list[JavaObject]:
    return _seq_to_list(df._jdf.queryExecution().optimizedPlan().collectLeaves())


def _iter_simple_nodes(plan: JavaObject) -> Iterator[tuple[JavaObject, str]]:
    """Yield consecutive simple unary nodes and their names, from the plan root down."""
    while (node_name := plan.nodeName()) in _SIMPLE_PLAN_NODES:
        yield plan, node_name
        plan = plan.child()


def _is_grouping_node(node: JavaObject, node_name: str) -> bool:
    return node_name == "Window" or (
        node_name == "Aggregate" and node.groupingExpressions().nonEmpty()
    )


def _walk_plan(plan: JavaObject) -> Iterator[tuple[JavaObject, str, list[JavaObject]]]:
    """Yield ``(node, name, children)`` across a plan and its subqueries, treating views as leaves."""
    stack = [plan]
    while stack:
        node = stack.pop()
        node_name = node.nodeName()
        children = [] if node_name == "View" else _seq_to_list(node.children())
        yield node, node_name, children
        stack += children + _seq_to_list(node.subqueries())


def _summarize_error(error: Exception) -> str:
    """Return the first line of an error's root cause message."""
    if isinstance(error, Py4JJavaError):
        error = error.java_exception
        while error.getCause() is not None:
            error = error.getCause()
    return str(error).strip().partition("\n")[0]


def with_statement_results(questions: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join results to questions. Without a statement, ``call_error`` determines the outcome."""
    fallback_outcome = when(col("call_error").isNull(), "no_sql").otherwise("failed")
    return join_lookup(questions, results, ["statement"], "left").withColumns(
        {
            "outcome": coalesce("outcome", fallback_outcome),
            "error": coalesce("error", "call_error"),
        }
    )
