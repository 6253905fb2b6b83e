"""Language-agnostic extraction of constant assignments from source code and configuration.

Supports `name = value` with `=`, `:`, `:=` or `=>`, quoted and subscripted names, type annotations,
`var name string = value`, `#define NAME value` and `<name>value</name>`. A value is a literal, a previously
assigned name, or a concatenation or interpolation of these. Multiline literals may be quoted strings or YAML
blocks. String contents are also scanned, because connection strings contain nested assignments.
"""

import re
from dataclasses import dataclass, field

_STRING = r"""
    (?<![\w\\])[rRbBuUfF]{0,2}
    (?: (?P<triple>\"{3}|'{3})(?P<long>.*?)(?P=triple)
      | (?P<quote>["'`])(?P<short>(?:\\.|(?!(?P=quote))[^\\\n])*+)(?P=quote) )
"""
_NAME = r"[A-Za-z_][\w.-]*+"
_FLAGS = re.VERBOSE | re.DOTALL

_TOKEN = re.compile(
    rf"""{_STRING}
      | \#define[ \t]+(?P<defined>{_NAME})
      | (?:var|const)[ \t]++(?P<declared>{_NAME})[ \t]++(?:string|\[\]byte)[ \t]*+=
      | <(?P<element>{_NAME})>
      | (?P<name>{_NAME})
      | (?P<comparison>[=!<>]=+|::|://)
      | (?P<operator>:=|=>|=|:)
      | [^ \t\]]""",
    _FLAGS,
)
_TERM = re.compile(
    rf"""[ \t]*+(?:\(\s*+)?
        (?: {_STRING}
          | (?!{_NAME}(?:[ \t]++:?=|:[ \t]|:?=[^=\s]))  # that is the name of the next assignment
            (?P<bare>(?:\$\{{\w+\}}|[^\s"'`,;&()\[\]{{}}<>])++)(?P<computed>[(\[])? )""",
    _FLAGS,
)
# A plain quoted string may span lines only if it is the entire value, so an unmatched quote consumes nothing.
_MULTILINE_STRING = re.compile(
    r"""[ \t]*+(?P<quote>["'`])
        (?P<lines>(?:\\.|(?!(?P=quote))[^\\\n])*+ \n (?:\\.|(?!(?P=quote))[^\\])*+)
        (?P=quote)(?=[ \t,;]*+(?:[\r\n\#]|\Z))""",
    _FLAGS,
)
_BLOCK_HEADER = re.compile(r"[ \t]++[|>][+-]?[ \t\r]*+\n(?P<indent>[ ]++)")
_INDENT = re.compile("[ ]*+")
_LINE = re.compile(r"(?P<content>[^\r\n]*+)[\r\n]*+")
_CONCAT_OPERATOR = re.compile(r"""[ \t]*+(?:(?:\+|\.\.?(?=\s)|\|\|)\s*+|(?=["']))""")
_TYPE_ANNOTATION = re.compile(r"[ \t]*+[A-Za-z_&][\w.\[\]]*+[ \t]++=(?!=)")
_VARIABLE_REFERENCE = re.compile(r"[$#]?\{(\w+)\}|\$(\w+)|%\((\w+)\)s")


@dataclass(eq=False)
class Assignment:
    """An assignment of a constant value to a name.

    Attributes:
        name: The target as written.
        parts: Non-empty literals and referenced assignments, in order. The full value is never
            materialized, since a few lines of repeated doubling could exhaust memory.
        quoted: Whether any part was quoted, which rules out prose or a variable name.
        literals: Spans of the literals that appear directly in this assignment.
    """

    name: str
    parts: list["str | Assignment"] = field(default_factory=list)
    quoted: bool = False
    literals: list[tuple[int, int]] = field(default_factory=list)

    @property
    def sources(self) -> list["Assignment"]:
        return [part for part in self.parts if isinstance(part, Assignment)]

    def add_literal(self, text: str, start: int, end: int, quoted: bool) -> None:
        if start < end:
            self.literals.append((start, end))
            self.parts.append(text[start:end])
            self.quoted |= quoted

    def add_source(self, source: "Assignment") -> None:
        if source.parts:
            self.parts.append(source)
            self.quoted |= source.quoted


def parse_assignments(text: str) -> list[Assignment]:
    """Return the constant assignments in `text`, each listed after its dependencies."""
    assignments = []
    constants = {}
    scan_queue = [(0, len(text))]
    for pos, end in scan_queue:
        target = None
        while token := _TOKEN.search(text, pos, end):
            pos = token.end()
            declared_name = token["defined"] or token["declared"] or token["element"]
            if name := declared_name or (token["operator"] and target):
                if token["operator"] == ":" and (
                    annotation := _TYPE_ANNOTATION.match(text, pos, end)
                ):
                    pos = annotation.end()
                assignment = Assignment(name)
                pos = _parse_value(assignment, text, pos, end, constants, scan_queue)
                # Assigning a non-constant value also invalidates the name's previous value.
                constants[name] = assignment
                assignments.append(assignment)
            elif content_span := _string_content_span(token):
                scan_queue.append(content_span)
            target = token["name"] or token["short"]
    return [assignment for assignment in assignments if assignment.parts]


def _string_content_span(match: re.Match) -> tuple[int, int] | None:
    """Return the span between the quotes, or None if the match is not a string."""
    return next(
        (match.span(group) for group in ("long", "short") if match[group] is not None),
        None,
    )


def _yaml_block_span(text: str, pos: int, end: int) -> tuple[int, int] | None:
    """If a YAML block header starts at `pos`, return the span of the lines indented deeper than its key."""
    if not (header := _BLOCK_HEADER.match(text, pos, end)):
        return None
    indent = header["indent"]
    line_start = header.start("indent")
    block_end = header.end()
    if len(_INDENT.match(text, text.rfind("\n", 0, pos) + 1)[0]) >= len(indent):
        return None
    while text.startswith(indent, line_start, end):
        line = _LINE.match(text, line_start, end)
        block_end = line.end("content")
        line_start = line.end()
    return header.end(), block_end


def _parse_value(
    assignment: Assignment,
    text: str,
    pos: int,
    end: int,
    constants: dict[str, Assignment],
    scan_queue: list,
) -> int:
    """Parse the value at `pos` into `assignment`, queue its string spans and return its end offset."""
    if multiline := _MULTILINE_STRING.match(text, pos, end):
        content_span = multiline.span("lines")
        value_end = multiline.end()
    elif content_span := _yaml_block_span(text, pos, end):
        value_end = content_span[1]
    if content_span:
        scan_queue.append(content_span)
        assignment.add_literal(text, *content_span, quoted=True)
        return value_end

    term_start = pos
    while term := _TERM.match(text, term_start, end):
        if term["computed"]:
            return term.end()
        if content_span := _string_content_span(term):
            scan_queue.append(content_span)
        if term["bare"] in constants:
            assignment.add_source(constants[term["bare"]])
        else:
            start, stop = content_span or term.span("bare")
            for reference in _VARIABLE_REFERENCE.finditer(text, start, stop):
                if source := constants.get(reference[reference.lastindex]):
                    assignment.add_literal(
                        text, start, reference.start(), bool(content_span)
                    )
                    assignment.add_source(source)
                    start = reference.end()
            assignment.add_literal(text, start, stop, bool(content_span))
        pos = term.end()
        if not (concat_operator := _CONCAT_OPERATOR.match(text, pos, end)):
            break
        term_start = concat_operator.end()
    return pos
