"""Render identifiers, literals and column expressions as SQL text."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import Column


def quoted_name(name: str) -> str:
    """Escape and quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quoted_text(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def column_to_sql(
    column: Column, render_reference: Callable[[str], str] = quoted_name
) -> str:
    """Render an expression as a SQL function body, so DataFrame and SQL code share one definition.

    ``render_reference`` returns the SQL for each referenced column. Spark's own rendering is for
    display only and cannot be parsed back.
    """

    def render(node: JavaObject) -> str:
        match node.productPrefix():
            case "UnresolvedFunction":
                return _call(
                    node.functionName(),
                    list(_iter_jvm_collection(node.arguments())),
                    render,
                )
            case "Literal":
                return _to_sql_literal(node.value())
            case "UnresolvedAttribute":
                name, *fields = _iter_jvm_collection(node.nameParts())
                return ".".join([render_reference(name), *map(quoted_name, fields)])
            case "UnresolvedNamedLambdaVariable":
                return quoted_name(node.name())
            case "LambdaFunction":
                variables = ", ".join(
                    map(render, _iter_jvm_collection(node.arguments()))
                )
                params = f"({variables})" if "," in variables else variables
                return f"{params} -> {render(node.function())}"
            case "UnresolvedExtractValue":
                return f"{render(node.child())}[{render(node.extraction())}]"
            case "CaseWhenOtherwise":
                branches = _iter_jvm_collection(node.branches())
                clauses = [
                    f"WHEN {render(branch._1())} THEN {render(branch._2())}"
                    for branch in branches
                ]
                clauses += [
                    f"ELSE {render(default)}"
                    for default in _iter_jvm_collection(node.otherwise())
                ]
                return f"(CASE {' '.join(clauses)} END)"
            case "Cast":
                cast = "TRY_CAST" if "Try" in node.evalMode().toString() else "CAST"
                return f"{cast}({render(node.child())} AS {node.dataType().sql()})"
            case "Alias":
                return render(node.child())
            case node_type:
                raise ValueError(
                    f"An expression with a {node_type} cannot be written as SQL."
                )

    return render(column._jc.node())


def _call(
    name: str, arguments: list[JavaObject], render: Callable[[JavaObject], str]
) -> str:
    if name == "struct":
        named_fields = [
            f"{quoted_text(field.name().head())}, {render(field)}"
            for field in arguments
        ]
        return f"named_struct({', '.join(named_fields)})"
    return f"{quoted_name(name)}({', '.join(map(render, arguments))})"


def _to_sql_literal(value: object) -> str:
    if isinstance(value, str):
        return quoted_text(value)
    return (
        "NULL"
        if value is None
        else f"{value!r}D" if isinstance(value, float) else f"({value})"
    )


def _iter_jvm_collection(collection: JavaObject) -> Iterator:
    iterator = collection.iterator()
    while iterator.hasNext():
        yield iterator.next()
