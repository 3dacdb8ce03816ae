"""Compile a chat template's AST into Python closures that render conversations.

Constant folding first evaluates everything independent of the conversation. Each remaining node compiles to
a closure, so rendering never traverses the AST. No source text is ever executed: names are resolved at
compile time, operations come from a fixed table, and fields are dictionary keys, never Python attributes.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from wharfline.llm.template_parser import (
    Assign,
    Block,
    Branch,
    Conditional,
    Constant,
    MessageLoop,
    Emit,
    Expression,
    Generation,
    Operation,
    ShortCircuit,
    Statement,
    TemplateError,
    Variable,
    parse,
)

# Enforced on concatenation, which is the only way a template can grow a value.
_MAX_VALUE_LENGTH = 1 << 28


@dataclass
class RenderState:
    """Input and output for a slice of `messages` starting at index `first` in a conversation of length `total`."""

    messages: Sequence[Mapping[str, str]]
    first: int
    total: int
    variables: dict[str, object] = field(default_factory=dict)
    chunks: list[str] = field(default_factory=list)
    length: int = 0
    loss_spans: list[tuple[int, int]] = field(default_factory=list)


RenderStep = Callable[[RenderState], None]
# Variables that may be bound at a given point in a template. They evaluate to none if the assignment did not run.
Scope = set[str]


def _as_text(value: object) -> str:
    if not isinstance(value, str | int | None):
        raise TemplateError("Only texts and numbers can be written.")
    return "" if value is None else str(value)


def _add(left: str | int, right: str | int) -> str | int:
    if len(_as_text(left)) + len(_as_text(right)) > _MAX_VALUE_LENGTH:
        raise TemplateError("A value has grown too long.")
    return left + right


_OPERATIONS: dict[str, Callable] = {
    "+": _add,
    "-": operator.sub,
    "%": lambda left, right: operator.index(left) % right,
    "~": lambda left, right: _add(_as_text(left), _as_text(right)),
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda item, collection: item in collection,
    "not": operator.not_,
    "item": operator.getitem,
    "list": lambda *items: items,
    "|trim": str.strip,
    "|upper": str.upper,
    "|lower": str.lower,
    "|capitalize": str.capitalize,
    "|length": len,
}
_EVALUATION_ERRORS = (TypeError, LookupError, ArithmeticError)


def compile_template(
    source: str, constants: Mapping[str, str | int | None]
) -> RenderStep:
    """Compile a template into a function that writes its output to a `RenderState`.

    Content before the loop is emitted only if the messages start the conversation, and content after it
    only if they end it. Slices of a conversation can therefore be rendered separately and concatenated.
    """
    try:
        steps = list(_compile_top_level(fold(parse(source), constants)))
    except RecursionError:
        raise TemplateError("An expression is too long.") from None

    def render(state: RenderState) -> None:
        try:
            for step in steps:
                step(state)
        except _EVALUATION_ERRORS as exc:
            raise TemplateError(f"The template cannot be evaluated: {exc!r}") from exc

    return render


def fold(block: Block, constants: Mapping[str, object]) -> Block:
    """Propagate and fold constants, eliminate dead branches, and merge adjacent literal text."""
    return _merge_adjacent_text(_fold_statements(block, dict(constants)))


def _merge_adjacent_text(statements: Iterable[Statement]) -> Block:
    merged: list[Statement] = []
    for statement in statements:
        match merged[-1:], statement:
            case [Emit(Constant(previous))], Emit(Constant(value)):
                merged[-1] = Emit(Constant(_OPERATIONS["~"](previous, value)))
            case _:
                merged.append(statement)
    return tuple(merged)


def _fold_statements(block: Block, constants: dict[str, object]) -> Iterator[Statement]:
    for statement in block:
        match statement:
            case Emit(value):
                yield Emit(_fold_expression(value, constants))
            case Assign(name, value):
                if isinstance(value := _fold_expression(value, constants), Constant):
                    constants[name] = value.value
                else:
                    constants.pop(name, None)
                    yield Assign(name, value)
            case Branch(condition, then, otherwise):
                yield from _fold_branch(
                    _fold_expression(condition, constants), then, otherwise, constants
                )
            case Generation(body):
                yield Generation(fold(body, constants))
            case MessageLoop(name, body):
                yield MessageLoop(
                    name,
                    fold(
                        body,
                        {
                            key: constants[key]
                            for key in constants.keys() - {name, "loop"}
                        },
                    ),
                )


def _fold_branch(
    condition: Expression, then: Block, otherwise: Block, constants: dict[str, object]
) -> Block:
    """Fold an `if`, keeping constants that match in both branches and assigning the rest at each branch's end."""
    if isinstance(condition, Constant):
        return tuple(
            _fold_statements(then if condition.value else otherwise, constants)
        )
    then_env, else_env = branch_envs = dict(constants), dict(constants)
    branches = [
        list(_fold_statements(branch, env))
        for branch, env in zip((then, otherwise), branch_envs)
    ]
    constants.clear()
    constants.update(
        {
            name: value
            for name, value in then_env.items()
            if else_env.get(name, ...) is value
        }
    )
    for branch, env in zip(branches, branch_envs):
        branch += [
            Assign(name, Constant(value))
            for name, value in env.items()
            if name not in constants
        ]
    return (Branch(condition, *map(_merge_adjacent_text, branches)),)


def _fold_expression(
    expression: Expression, constants: dict[str, object]
) -> Expression:
    match expression:
        case Variable(name) if name in constants:
            return Constant(constants[name])
        case Conditional(condition, then, otherwise):
            if isinstance(
                condition := _fold_expression(condition, constants), Constant
            ):
                return _fold_expression(
                    then if condition.value else otherwise, constants
                )
            return Conditional(
                condition,
                _fold_expression(then, constants),
                _fold_expression(otherwise, constants),
            )
        case ShortCircuit(short_circuit_on, left, right):
            if isinstance(left := _fold_expression(left, constants), Constant):
                return (
                    left
                    if bool(left.value) == short_circuit_on
                    else _fold_expression(right, constants)
                )
            return ShortCircuit(
                short_circuit_on, left, _fold_expression(right, constants)
            )
        case Operation(name, operands):
            if name not in _OPERATIONS:
                raise TemplateError(f"There is no filter '{name[1:]}'.")
            operands = tuple(
                _fold_expression(operand, constants) for operand in operands
            )
            if not all(isinstance(operand, Constant) for operand in operands):
                return Operation(name, operands)
            try:
                return Constant(
                    _OPERATIONS[name](*[operand.value for operand in operands])
                )
            except _EVALUATION_ERRORS as exc:
                raise TemplateError(
                    f"The template cannot be evaluated: {exc!r}"
                ) from exc
    return expression


def _compile_expression(
    expression: Expression, scope: Scope
) -> Callable[[RenderState], object]:
    match expression:
        case Constant(value):
            return lambda state: value
        case Variable(name):
            if name not in scope:
                raise TemplateError(f"'{name}' is not defined.")
            return lambda state: state.variables.get(name)
        case Conditional(condition, then, otherwise):
            eval_condition, eval_then, eval_else = (
                _compile_expression(node, scope)
                for node in (condition, then, otherwise)
            )
            return lambda state: (
                eval_then(state) if eval_condition(state) else eval_else(state)
            )
        case ShortCircuit(short_circuit_on, left, right):
            eval_left = _compile_expression(left, scope)
            eval_right = _compile_expression(right, scope)
            return lambda state: (
                left_value
                if bool(left_value := eval_left(state)) == short_circuit_on
                else eval_right(state)
            )
        case Operation(name, operands):
            function = _OPERATIONS[name]
            arguments = [_compile_expression(operand, scope) for operand in operands]
            return lambda state: function(*[argument(state) for argument in arguments])


def _compile_top_level(block: Block) -> Iterator[RenderStep]:
    scope, should_run = Scope(), _begins_conversation
    for statement in block:
        step = _compile_statement(statement, scope)
        if isinstance(statement, MessageLoop):
            should_run = _ends_conversation
        yield (
            step
            if isinstance(statement, MessageLoop | Assign)
            else _make_conditional_step(should_run, step)
        )


def _compile_block(block: Block, scope: Scope) -> RenderStep:
    steps = [_compile_statement(statement, scope) for statement in block]

    def render_block(state: RenderState) -> None:
        for step in steps:
            step(state)

    return render_block


def _compile_statement(statement: Statement, scope: Scope) -> RenderStep:
    """Compile a statement into a closure. An assignment also adds its target to `scope`."""
    match statement:
        case Emit(value):
            return _make_emit_step(_compile_expression(value, scope))
        case Assign(name, value):
            evaluate = _compile_expression(value, scope)
            scope.add(name)
            return lambda state: operator.setitem(
                state.variables, name, evaluate(state)
            )
        case Branch(condition, then, otherwise):
            eval_condition = _compile_expression(condition, scope)
            then_step = _compile_block(then, scope)
            else_step = _compile_block(otherwise, scope)
            return lambda state: (
                then_step(state) if eval_condition(state) else else_step(state)
            )
        case Generation(body):
            return _with_loss_mask(_compile_block(body, scope.copy()))
        case MessageLoop(name, body):
            return _make_message_loop(
                name, _compile_block(body, scope | {"loop", name})
            )


def _make_emit_step(evaluate: Callable[[RenderState], object]) -> RenderStep:
    def emit(state: RenderState) -> None:
        state.chunks.append(text := _as_text(evaluate(state)))
        state.length += len(text)

    return emit


def _with_loss_mask(body: RenderStep) -> RenderStep:
    def render_with_loss_span(state: RenderState) -> None:
        start = state.length
        num_prior_spans = len(state.loss_spans)
        outer_variables = state.variables.copy()
        body(state)
        state.loss_spans[num_prior_spans:], state.variables = [
            (start, state.length)
        ], outer_variables

    return render_with_loss_span


def _make_message_loop(name: str, body: RenderStep) -> RenderStep:
    def render_messages(state: RenderState) -> None:
        outer_variables = state.variables
        for index, message in enumerate(state.messages, state.first):
            loop_context = {
                "index0": index,
                "index": index + 1,
                "first": index == 0,
                "last": index + 1 == state.total,
            }
            state.variables = outer_variables | {
                "loop": loop_context | {"length": state.total},
                name: message,
            }
            body(state)
        state.variables = outer_variables

    return render_messages


def _make_conditional_step(
    condition: Callable[[RenderState], bool], step: RenderStep
) -> RenderStep:
    return lambda state: step(state) if condition(state) else None


def _begins_conversation(state: RenderState) -> bool:
    return state.first == 0


def _ends_conversation(state: RenderState) -> bool:
    return state.first + len(state.messages) == state.total
