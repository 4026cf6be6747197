"""A small, sandboxed template language for conversations, compiled to Python closures.

    {% for message in messages %}<|{{ message.role | escape }}|>
    {% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}
    {% else %}{{ message.text | escape }}{% endif %}</turn>{% endfor %}

Tags: for message in messages, if / elif / else, generation (the text a model learns to produce).
Expressions: strings, message.role, message.text, loop.index, loop.first, loop.last, ==, !=, and, or,
not, +, brackets and the filters escape, trim, upper and lower. Nothing else can be reached from a template.
Messages are read one at a time, so a conversation need not fit in memory.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

#: Text escapes: no escaped text holds a control character of the markup. Written and read back with these.
ESCAPES = {"\\": "\\\\", "<": "\\l", ">": "\\g", "|": "\\p"}
_ESCAPED = str.maketrans(ESCAPES)
_UNESCAPED = {written: plain for plain, written in ESCAPES.items()}
_TAGS = re.compile(r"\{%-?\s*(.*?)\s*-?%\}|\{\{\s*(.*?)\s*\}\}", re.DOTALL)
_TOKENS = re.compile(r"\s*(?:('(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\")|(==|!=|[+|().])|([A-Za-z_]\w*)|(\S))")
FILTERS: dict[str, Callable[[str], str]] = {"escape": lambda s: escape(s), "trim": str.strip, "upper": str.upper, "lower": str.lower}
NAMES = {"message.role", "message.text", "loop.index", "loop.first", "loop.last"}


def escape(text: str) -> str:
    return text.translate(_ESCAPED)


def unescape(text: str) -> str:
    return re.sub(r"\\.", lambda m: _UNESCAPED[m[0]], text)


class TemplateError(ValueError):
    """The template is not part of the language."""


@dataclass(frozen=True)
class Node:
    """A node of the syntax tree: kind, a value and child nodes."""

    kind: str
    value: object = None
    parts: tuple[Node, ...] = ()


Piece = tuple[str, bool]
Emit = Callable[[dict, bool], Iterator[Piece]]


def compile_template(source: str) -> Callable[[Iterable[tuple[str, str]]], Iterator[Piece]]:
    """Compile a template to a function from (role, text) messages to (text, is_generation) pieces."""
    emit = _block(fold(parse(source)))
    return lambda messages: emit({"messages": messages}, False)


def parse(source: str) -> Node:
    """The syntax tree of a template."""
    items, end = [], 0
    for tag in _TAGS.finditer(source):
        items += [("text", source[end : tag.start()])] * (tag.start() > end)
        items.append(("tag", tag[1]) if tag[1] is not None else ("value", tag[2]))
        end = tag.end()
    items += [("text", source[end:])] * (end < len(source))
    items.reverse()
    tree, stop = _parse_block(items, ())
    return tree


def _parse_block(items: list[tuple[str, str]], ends: tuple[str, ...]) -> tuple[Node, str]:
    parts = []
    while items:
        kind, content = items.pop()
        word = content.split(None, 1)[0] if kind == "tag" and content else ""
        if kind == "text":
            parts.append(Node("constant", content))
        elif kind == "value":
            parts.append(parse_expression(content))
        elif word in ends:
            return Node("block", parts=tuple(parts)), content
        elif word == "for" and content.split() == ["for", "message", "in", "messages"]:
            parts.append(Node("for", parts=(_parse_block(items, ("endfor",))[0],)))
        elif content == "generation":
            parts.append(Node("generation", parts=(_parse_block(items, ("endgeneration",))[0],)))
        elif word == "if":
            parts.append(_parse_if(items, content[2:]))
        else:
            raise TemplateError(f"unknown or misplaced tag: {content!r}")
    if ends:
        raise TemplateError(f"missing {ends[-1]}")
    return Node("block", parts=tuple(parts)), ""


def _parse_if(items: list[tuple[str, str]], condition: str) -> Node:
    then, stop = _parse_block(items, ("elif", "else", "endif"))
    if stop.startswith("elif"):
        other = _parse_if(items, stop[4:])
    else:
        other = _parse_block(items, ("endif",))[0] if stop == "else" else Node("block")
    return Node("if", parts=(parse_expression(condition), then, other))


def parse_expression(source: str) -> Node:
    """An expression by precedence: or, and, not, comparison, +, filter."""
    tokens = [next((i, t) for i, t in enumerate(m.groups()) if t is not None) for m in _TOKENS.finditer(source)]
    tokens.reverse()

    def take(*wanted: str) -> str | None:
        return tokens.pop()[1] if tokens and tokens[-1][0] and tokens[-1][1] in wanted else None

    def chain(operators: tuple[str, ...], inner: Callable[[], Node]) -> Node:
        left = inner()
        while operator := take(*operators):
            left = Node(operator, parts=(left, inner()))
        return left

    def negation() -> Node:
        return Node("not", parts=(negation(),)) if take("not") else chain(("==", "!="), lambda: chain(("+",), filtered))

    def filtered() -> Node:
        value = atom()
        while take("|"):
            name = tokens.pop()[1] if tokens else ""
            if name not in FILTERS:
                raise TemplateError(f"unknown filter: {name!r}")
            value = Node("filter", name, (value,))
        return value

    def atom() -> Node:
        if take("("):
            inner = disjunction()
            if not take(")"):
                raise TemplateError(f"missing bracket in {source!r}")
            return inner
        kind, token = tokens.pop() if tokens else (3, "")
        if kind == 0:
            return Node("constant", re.sub(r"\\(.)", lambda m: {"n": "\n", "t": "\t"}.get(m[1], m[1]), token[1:-1]))
        name = f"{token}.{tokens.pop()[1]}" if kind == 2 and take(".") and tokens else token
        if name not in NAMES:
            raise TemplateError(f"unknown name: {name!r}")
        return Node("name", name)

    def disjunction() -> Node:
        return chain(("or",), lambda: chain(("and",), negation))

    tree = disjunction()
    if tokens:
        raise TemplateError(f"unexpected {tokens[-1][1]!r} in {source!r}")
    return tree


OPERATORS: dict[str, Callable] = {
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "+": lambda a, b: str(a) + str(b),
    "and": lambda a, b: a and b,
    "or": lambda a, b: a or b,
    "not": lambda a: not a,
}


def fold(node: Node) -> Node:
    """The same tree with constant parts computed, neighbouring texts joined and dead branches gone."""
    parts = tuple(map(fold, node.parts))
    fixed = all(p.kind == "constant" for p in parts)
    if node.kind in OPERATORS and fixed:
        return Node("constant", OPERATORS[node.kind](*(p.value for p in parts)))
    if node.kind == "filter" and fixed:
        return Node("constant", FILTERS[node.value](str(parts[0].value)))
    if node.kind == "if" and parts[0].kind == "constant":
        return parts[1] if parts[0].value else parts[2]
    if node.kind == "block":
        joined: list[Node] = []
        for part in (inner for p in parts for inner in (p.parts if p.kind == "block" else (p,))):
            if part.kind == "constant" and joined and joined[-1].kind == "constant":
                joined[-1] = Node("constant", str(joined[-1].value) + str(part.value))
            else:
                joined.append(part)
        return Node("block", parts=tuple(joined))
    return Node(node.kind, node.value, parts)


def _value(node: Node) -> Callable[[dict], object]:
    """A closure that computes an expression."""
    if node.kind == "constant":
        return lambda scope: node.value
    if node.kind == "name":
        return lambda scope: scope[node.value]
    inner = [_value(p) for p in node.parts]
    if node.kind == "filter":
        change = FILTERS[node.value]
        return lambda scope: change(str(inner[0](scope)))
    operator = OPERATORS[node.kind]
    return lambda scope: operator(*(part(scope) for part in inner))


def _block(node: Node) -> Emit:
    """A closure that renders a node piece by piece."""
    if node.kind == "block":
        inner = [_block(p) for p in node.parts]
        return lambda scope, learn: (piece for part in inner for piece in part(scope, learn))
    if node.kind == "generation":
        body = _block(node.parts[0])
        return lambda scope, learn: body(scope, True)
    if node.kind == "if":
        test, then, other = _value(node.parts[0]), _block(node.parts[1]), _block(node.parts[2])
        return lambda scope, learn: then(scope, learn) if test(scope) else other(scope, learn)
    if node.kind == "for":
        return _loop(_block(node.parts[0]))
    value = _value(node)
    return lambda scope, learn: iter([(str(value(scope)), learn)])


def _loop(body: Emit) -> Emit:
    def run(scope: dict, learn: bool) -> Iterator[Piece]:
        index, waiting = 0, None
        for message in scope["messages"]:
            if waiting is not None:
                yield from body(_turn(waiting, index, False), learn)
            index, waiting = index + 1, message
        if waiting is not None:
            yield from body(_turn(waiting, index, True), learn)

    return run


def _turn(message: tuple[str, str], index: int, last: bool) -> dict:
    role, text = message
    return {"message.role": role, "message.text": text, "loop.index": index, "loop.first": index == 1, "loop.last": last, "messages": ()}
