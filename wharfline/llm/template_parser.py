"""Parser for chat templates, which use a small, restricted subset of Jinja.

Statements are `{{ value }}`, `{% if %}` with `elif` and `else`, `{% set name = value %}`,
`{% generation %}` around text to train on, one `{% for name in messages %}` at the top level, and
`{# comments #}`. A `-` just inside a tag delimiter strips the adjacent whitespace.

Expressions support strings, integers, `true`, `false`, `none`, lists, `name.field` and `name['field']`, the
operators `+ - % ~ == != < <= > >= in not and or`, `a if condition else b`, and filters such as `| trim`.
Function calls are not supported, so a template can only access the values passed to it.

As in Jinja, `and` and `or` return one of their operands, and a variable set inside an `if` stays in scope after it.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass


class TemplateError(ValueError):
    """Raised when a template is malformed or attempts a disallowed operation."""


@dataclass(frozen=True)
class Constant:
    """A value known at compile time."""

    value: object


@dataclass(frozen=True)
class Variable:
    """A variable reference."""

    name: str


@dataclass(frozen=True)
class Operation:
    """An operator or filter applied to its operands."""

    name: str
    operands: tuple[Expression, ...]


@dataclass(frozen=True)
class Conditional:
    """A conditional expression; only the selected branch is evaluated."""

    condition: Expression
    then: Expression
    otherwise: Expression


@dataclass(frozen=True)
class ShortCircuit:
    """An `and` or `or` that short-circuits to `left` if its truth value equals `decisive` (true for `or`)."""

    decisive: bool
    left: Expression
    right: Expression


@dataclass(frozen=True)
class Emit:
    """Write a value to the output."""

    value: Expression


@dataclass(frozen=True)
class Assign:
    """Bind a variable for the rest of the enclosing generation block, loop iteration or template."""

    name: str
    value: Expression


@dataclass(frozen=True)
class Branch:
    """Run one of two blocks, depending on a condition."""

    condition: Expression
    then: Block
    otherwise: Block


@dataclass(frozen=True)
class Generation:
    """Include a block's output in the loss mask."""

    body: Block


@dataclass(frozen=True)
class MessageLoop:
    """Run a block for every message."""

    name: str
    body: Block


Expression = Constant | Variable | Operation | Conditional | ShortCircuit
Statement = Emit | Assign | Branch | Generation | MessageLoop
Block = tuple[Statement, ...]

_STRING_LITERAL_PATTERN = r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*" """.strip()
_TAG_RE = re.compile(
    rf"""\{{#.*?#\}}|\{{\{{(?:{_STRING_LITERAL_PATTERN}|[^'"])*?\}}\}}|\{{%(?:{_STRING_LITERAL_PATTERN}|[^'"])*?%\}}""",
    re.DOTALL,
)
_TOKEN_RE = re.compile(rf"{_STRING_LITERAL_PATTERN}|\w+|[=!<>]=|\S", re.DOTALL)
_LITERALS = {"true": True, "false": False, "none": None}
_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}
# Infix operator precedence; unary `not` falls between `and` and the comparisons.
_PRECEDENCE = {"or": 1, "and": 2, "+": 5, "-": 5, "~": 6, "%": 7}
_PRECEDENCE |= dict.fromkeys(["==", "!=", "<", "<=", ">", ">=", "in", "not"], 4)
_NOT_PRECEDENCE = 3


def parse(source: str) -> Block:
    """Parse a template into an AST."""
    try:
        block, _ = _parse_block(_tokenize_template(source), top_level=True)
    except RecursionError:
        raise TemplateError("The template is nested too deeply.") from None
    if sum(isinstance(statement, MessageLoop) for statement in block) != 1:
        raise TemplateError("A template needs exactly one loop over the messages.")
    return block


class _Tag:
    """Token stream and expression parser for a single tag."""

    def __init__(self, content: str) -> None:
        self._content = content.strip()
        self._tokens = deque(_TOKEN_RE.findall(content))

    def peek(self) -> str:
        return self._tokens[0] if self._tokens else ""

    def take(self) -> str:
        return self._tokens.popleft() if self._tokens else ""

    def accept(self, token: str) -> bool:
        return self.peek() == token and self.take() == token

    def expect(self, *tokens: str) -> None:
        for token in tokens:
            if not self.accept(token):
                raise self.error(f"'{token}'" if token else "nothing more")

    def error(self, expected: str) -> TemplateError:
        return TemplateError(f"Expected {expected} in '{self._content}'.")

    def name(self) -> str:
        if not self.peek().isidentifier():
            raise self.error("a name")
        return self.take()

    def rest(self) -> Expression:
        """Parse the remaining tokens as a single expression."""
        value = self._expression()
        self.expect("")
        return value

    def _expression(self) -> Expression:
        value = self._infix(0)
        if not self.accept("if"):
            return value
        return Conditional(
            self._infix(0),
            value,
            self._expression() if self.accept("else") else Constant(None),
        )

    def _infix(self, parent_precedence: int) -> Expression:
        left = (
            Operation("not", (self._infix(_NOT_PRECEDENCE),))
            if self.accept("not")
            else self._postfix()
        )
        while _PRECEDENCE.get(self.peek(), 0) > parent_precedence:
            if (operator := self.take()) == "not":
                self.expect("in")
            right = self._infix(_PRECEDENCE[operator])
            match operator:
                case "and" | "or":
                    left = ShortCircuit(operator == "or", left, right)
                case "not":
                    left = Operation("not", (Operation("in", (left, right)),))
                case _:
                    left = Operation(operator, (left, right))
        return left

    def _postfix(self) -> Expression:
        value = self._atom()
        while True:
            if self.accept("."):
                value = Operation("item", (value, Constant(self.name())))
            elif self.accept("["):
                value = Operation("item", (value, self._expression()))
                self.expect("]")
            elif self.accept("|"):
                value = Operation(f"|{self.name()}", (value,))
            else:
                return value

    def _atom(self) -> Expression:
        token = self.take()
        if token == "-":
            return Operation("-", (Constant(0), self._postfix()))
        if token == "(":
            value = self._expression()
            self.expect(")")
            return value
        if token == "[":
            items = [self._expression()]
            while self.accept(","):
                items.append(self._expression())
            self.expect("]")
            return Operation("list", tuple(items))
        if len(token) > 1 and token[0] in "'\"":
            return Constant(
                re.sub(
                    r"(?s)\\(.)",
                    lambda escape: _ESCAPES.get(escape[1], escape[1]),
                    token[1:-1],
                )
            )
        if token.isdecimal():
            return Constant(int(token))
        if token.isidentifier():
            return (
                Constant(_LITERALS[token.lower()])
                if token.lower() in _LITERALS
                else Variable(token)
            )
        raise self.error("a value")


def _tokenize_template(source: str) -> Iterator[Emit | _Tag]:
    """Yield `Emit` statements for literal text and `{{ }}`, and unparsed tags for `{% %}`."""
    tags = _TAG_RE.findall(source)
    for previous_tag, text, tag in zip(["", *tags], _TAG_RE.split(source), [*tags, ""]):
        if unclosed := re.search(r"\{[{%#]", text):
            raise TemplateError(f"'{unclosed[0]}' is never closed.")
        text = text.lstrip() if previous_tag[-3:-2] == "-" else text
        if text := text.rstrip() if tag[2:3] == "-" else text:
            yield Emit(Constant(text))
        if tag[:2] in ("{{", "{%"):
            tokens = _Tag(tag[2:-2].removeprefix("-").removesuffix("-"))
            yield Emit(tokens.rest()) if tag[1] == "{" else tokens


def _parse_block(
    segments: Iterator[Emit | _Tag], *end_keywords: str, top_level: bool = False
) -> tuple[Block, _Tag | None]:
    """Parse up to a tag starting with one of `end_keywords`, and return the statements and that tag."""
    statements = []
    for segment in segments:
        if isinstance(segment, _Tag) and segment.peek() in end_keywords:
            return tuple(statements), segment
        statements.append(
            segment
            if isinstance(segment, Emit)
            else _parse_statement(segment, segments, top_level)
        )
    if end_keywords:
        raise TemplateError(f"'{end_keywords[-1]}' is missing.")
    return tuple(statements), None


def _parse_closed_block(segments: Iterator[Emit | _Tag], end_keyword: str) -> Block:
    block, tag = _parse_block(segments, end_keyword)
    tag.expect(end_keyword, "")
    return block


def _parse_statement(
    tag: _Tag, segments: Iterator[Emit | _Tag], top_level: bool
) -> Statement:
    if tag.accept("if"):
        return _parse_branch(tag.rest(), segments)
    if tag.accept("set"):
        name = tag.name()
        tag.expect("=")
        return Assign(name, tag.rest())
    if tag.accept("generation"):
        tag.expect("")
        return Generation(_parse_closed_block(segments, "endgeneration"))
    if top_level and tag.accept("for"):
        name = tag.name()
        tag.expect("in", "messages", "")
        return MessageLoop(name, _parse_closed_block(segments, "endfor"))
    raise tag.error("a statement that is allowed here")


def _parse_branch(condition: Expression, segments: Iterator[Emit | _Tag]) -> Branch:
    then, tag = _parse_block(segments, "elif", "else", "endif")
    if (keyword := tag.take()) == "elif":
        return Branch(condition, then, (_parse_branch(tag.rest(), segments),))
    tag.expect("")
    return Branch(
        condition,
        then,
        _parse_closed_block(segments, "endif") if keyword == "else" else (),
    )
