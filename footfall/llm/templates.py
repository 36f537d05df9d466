"""A small chat template language, compiled to Python closures.

A template is text with ``{{ expression }}`` and these tags::

    {% for message in messages %} ... {% endfor %}          exactly once, at the top level
    {% if x %} ... {% elif y %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}                text the model is trained to generate

Expressions use Python syntax and support constants, template variables, ``message.role``,
``message.content``, ``loop.index0``, ``loop.first`` and ``loop.last``, with ``+``, ``-``, ``%``, comparisons,
``and``, ``or``, ``not``, ``a if x else b`` and the functions ``trim``, ``lower``, ``upper`` and ``capitalize``.
All other syntax is rejected and ``eval`` is never called, so a template can only access its own conversation.
Rendering is stateless across turns, so a long conversation can be rendered in chunks.
"""

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import groupby
from typing import Any, NamedTuple


class TemplateError(ValueError):
    """Raised when a template is malformed or uses an unsupported feature."""


class TurnContext(NamedTuple):
    """The per-turn values available inside the loop body."""

    role: str
    content: str
    index0: int
    first: bool
    last: bool


@dataclass
class RenderOutput:
    """Rendered text and its generation spans, as code point offsets."""

    parts: list[str] = field(default_factory=list)
    size: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.size += len(text)


class Node(NamedTuple):
    """A syntax tree node: text, print, if, generation or for."""

    kind: str
    value: str | ast.expr | None = None
    body: Sequence["Node"] = ()
    otherwise: Sequence["Node"] = ()


RenderStep = Callable[[TurnContext | None, RenderOutput], None]

_TAG = re.compile(r"\{\{(.*?)\}\}|\{%\s*(\w+)(.*?)%\}|(\{\{|\{%)", re.DOTALL)
_FIELDS = {"message": ("role", "content"), "loop": ("index0", "first", "last")}
_TEMPLATE_FUNCTIONS = {
    "trim": str.strip,
    "lower": str.lower,
    "upper": str.upper,
    "capitalize": str.capitalize,
}
_OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mod: lambda number, divisor: operator.index(number) % divisor,
    ast.Not: operator.not_,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda item, items: item in items,
    ast.NotIn: lambda item, items: item not in items,
}


class CompiledTemplate(NamedTuple):
    """The compiled sections before, inside and after the message loop. Each is a string or a closure."""

    head: str | RenderStep
    turn: str | RenderStep
    tail: str | RenderStep

    def render(self, turns: Sequence[TurnContext]) -> RenderOutput:
        """Render consecutive turns, adding the head if they start the conversation and the tail if they end it."""
        output, (render_head, render_turn, render_tail) = RenderOutput(), map(
            _as_step, self
        )
        if turns[0].first:
            render_head(None, output)
        for turn in turns:
            render_turn(turn, output)
        if turns[-1].last:
            render_tail(None, output)
        return output


def parse(source: str) -> list[Node]:
    return _parse_until(_tokenize(source), "end of template")[0]


def compile_template(
    source: str, variables: Mapping[str, Any], escape: Callable[[str], str]
) -> CompiledTemplate:
    """Compile a template, constant-folding everything that does not depend on the turn.

    Output derived from a message is passed through ``escape``, so special markers must go in the template's
    literal text or in expressions that include no message text.
    """
    if not all(isinstance(value, str | int | None) for value in variables.values()):
        raise TemplateError("Variables must be strings, integers, booleans or None")
    nodes = parse(source)
    loop_indices = [i for i, node in enumerate(nodes) if node.kind == "for"]
    if len(loop_indices) != 1:
        raise TemplateError(
            "A template needs exactly one loop over the messages, outside all other tags"
        )
    outer = _Compiler(variables, escape, {})
    inner = _Compiler(variables, escape, _FIELDS)
    [loop_idx] = loop_indices
    return CompiledTemplate(
        outer.block(nodes[:loop_idx]),
        inner.block(nodes[loop_idx].body),
        outer.block(nodes[loop_idx + 1 :]),
    )


def _tokenize(source: str) -> Iterator[tuple[str, str]]:
    end = 0
    for match in _TAG.finditer(source):
        expression, keyword, argument, unclosed = match.groups()
        if unclosed:
            raise TemplateError(
                f"The {unclosed} at position {match.start()} is never closed"
            )
        yield "literal text", source[end : match.start()]
        yield ("printed value", expression) if keyword is None else (keyword, argument)
        end = match.end()
    yield "literal text", source[end:]
    yield "end of template", ""


def _parse_until(
    tokens: Iterator[tuple[str, str]], *end_tags: str
) -> tuple[list[Node], str, str]:
    """Parse up to one of ``end_tags`` and return the nodes, the matched tag and its argument."""
    nodes = []
    while True:
        match next(tokens):
            case kind, argument if kind in end_tags:
                return nodes, kind, argument
            case "literal text", text:
                nodes.append(Node("text", text))
            case "printed value", expression:
                nodes.append(Node("print", _parse_expression(expression)))
            case "if", condition:
                nodes.append(_parse_if(tokens, condition))
            case "generation", _:
                nodes.append(
                    Node("generation", body=_parse_until(tokens, "endgeneration")[0])
                )
            case "for", header if header.split() == ["message", "in", "messages"]:
                nodes.append(Node("for", body=_parse_until(tokens, "endfor")[0]))
            case kind, argument:
                raise TemplateError(
                    f"Found {kind}{argument.rstrip()} where {' or '.join(end_tags)} was expected"
                )


def _parse_if(tokens: Iterator[tuple[str, str]], condition: str) -> Node:
    body, end_tag, argument = _parse_until(tokens, "elif", "else", "endif")
    if end_tag == "elif":
        orelse = [_parse_if(tokens, argument)]
    else:
        orelse = _parse_until(tokens, "endif")[0] if end_tag == "else" else []
    return Node("if", _parse_expression(condition), body, orelse)


def _parse_expression(source: str) -> ast.expr:
    try:
        return ast.parse(source.strip(), mode="eval").body
    except SyntaxError as error:
        raise TemplateError(f"Cannot read the expression {source.strip()!r}") from error


@dataclass(frozen=True)
class _Compiler:
    """Compiles nodes to constants where possible, and otherwise to closures that take the current turn."""

    variables: Mapping[str, Any]
    escape: Callable[[str], str]
    fields: Mapping[str, Sequence[str]]

    def block(
        self, nodes: Sequence[Node], in_generation: bool = False
    ) -> str | RenderStep:
        items = []
        for is_closure, group in groupby(
            (self.statement(node, in_generation) for node in nodes), callable
        ):
            items += group if is_closure else filter(None, ["".join(group)])
        if len(items) < 2:
            return items[0] if items else ""
        steps = list(map(_as_step, items))

        def render_block(turn: TurnContext | None, output: RenderOutput) -> None:
            for step in steps:
                step(turn, output)

        return render_block

    def statement(self, node: Node, in_generation: bool) -> str | RenderStep:
        match node.kind:
            case "text":
                return node.value
            case "print" if isinstance(if_expr := node.value, ast.IfExp):
                branches = [Node("print", if_expr.body)], [
                    Node("print", if_expr.orelse)
                ]
                return self.statement(
                    Node("if", if_expr.test, *branches), in_generation
                )
            case "print":
                value = self.expression(node.value)
                escape = self.escape
                return (
                    (lambda turn, output: output.write(escape(str(value(turn)))))
                    if callable(value)
                    else str(value)
                )
            case "if":
                test = self.expression(node.value)
                body, orelse = self.block(node.body, in_generation), self.block(
                    node.otherwise, in_generation
                )
                if not callable(test):
                    return body if test else orelse
                body, orelse = _as_step(body), _as_step(orelse)
                return lambda turn, output: (body if test(turn) else orelse)(
                    turn, output
                )
            case "generation" if not in_generation:
                return _make_generation_step(
                    _as_step(self.block(node.body, in_generation=True))
                )
        raise TemplateError(f"A {node.kind} tag cannot stand here")

    def expression(self, node: ast.expr) -> Any:
        """Compile an expression to a constant, or to a function that evaluates it for a given turn."""
        match node:
            case ast.Constant(str() | int() | None as value):
                return value
            case ast.Name(name) if name in self.variables:
                return self.variables[name]
            case ast.Attribute(
                ast.Name(name), attribute
            ) if attribute in self.fields.get(name, ()):
                return operator.attrgetter(attribute)
            case ast.Tuple(items) | ast.List(items):
                return self.call(lambda *values: values, *items)
            case ast.Call(ast.Name(name), [argument], []) if (
                name in _TEMPLATE_FUNCTIONS
            ):
                return self.call(_TEMPLATE_FUNCTIONS[name], argument)
            case ast.UnaryOp(op, operand) if type(op) in _OPERATORS:
                return self.call(_OPERATORS[type(op)], operand)
            case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]) if (
                type(op) in _OPERATORS
            ):
                return self.call(_OPERATORS[type(op)], left, right)
            case ast.IfExp(test, body, orelse):
                return _make_conditional(
                    self.expression(test),
                    self.expression(body),
                    self.expression(orelse),
                )
            case ast.BoolOp(op, [first, *others]):
                rest = ast.BoolOp(op, others) if len(others) > 1 else others[0]
                left = self.expression(first)
                right = self.expression(rest)
                return (
                    _make_conditional(left, right, left)
                    if isinstance(op, ast.And)
                    else _make_conditional(left, left, right)
                )
        raise TemplateError(f"{ast.unparse(node)!r} is not available here")

    def call(self, function: Callable, *arguments: ast.expr) -> Any:
        values = list(map(self.expression, arguments))
        if any(map(callable, values)):
            getters = list(map(_as_getter, values))
            return lambda turn: function(*[getter(turn) for getter in getters])
        try:
            return function(*values)
        except (TypeError, ZeroDivisionError) as error:
            raise TemplateError(str(error)) from error


def _make_conditional(test: Any, if_true: Any, if_false: Any) -> Any:
    if not callable(test):
        return if_true if test else if_false
    if_true, if_false = _as_getter(if_true), _as_getter(if_false)
    return lambda turn: if_true(turn) if test(turn) else if_false(turn)


def _make_generation_step(body: RenderStep) -> RenderStep:
    def render_generation(turn: TurnContext | None, output: RenderOutput) -> None:
        start = output.size
        body(turn, output)
        output.spans.append((start, output.size))

    return render_generation


def _as_getter(value: Any) -> Callable[[TurnContext], Any]:
    return value if callable(value) else lambda turn: value


def _as_step(item: str | RenderStep) -> RenderStep:
    return item if callable(item) else lambda turn, output: output.write(item)
