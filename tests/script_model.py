"""Reference interpreter for rule scripts. Parses by recursive descent and shares no code with the library's translator."""

from __future__ import annotations

import operator
import re

_TOKEN_PATTERN = re.compile(
    r'"(?:[^"\\]|\\["\\])*"|//[^\n]*|/\*.*?\*/|\d+(?:\.\d+)?|no-loop|[\w$]+|&&|\|\||[<>=!]=|\S',
    re.S,
)
_NUMBER_PATTERN = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?"
_ARITHMETIC_OPERATORS = {
    "+": operator.add,
    "-": operator.sub,
    "*": operator.mul,
    "/": lambda a, b: a / b if b else None,
}
_COMPARISON_OPERATORS = {
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}
_PRECEDENCE_LEVELS = [
    ["||"],
    ["&&"],
    ["==", "!=", *_COMPARISON_OPERATORS, "in", "matches", "not"],
    ["+", "-"],
    ["*", "/"],
]
_GETTER_TYPES = {"getString": str, "getDouble": float, "getBoolean": bool}


def read(value, target_type):
    """Cast a JSON value to str, float or bool, returning None if it cannot be cast."""
    if target_type is str:
        return str(value) if type(value) in (str, int) else None
    if target_type is float:
        return (
            float(value)
            if type(value) in (int, float) or re.fullmatch(_NUMBER_PATTERN, str(value))
            else None
        )
    return (
        value if type(value) is bool else {"true": True, "false": False}.get(str(value))
    )


def evaluate(node, message, target_type=float):
    op, *operands = node
    if op in ("literal", "containsKey"):
        return operands[0] if op == "literal" else operands[0] in message
    if op == "key" or op in _GETTER_TYPES:
        value = message.get(operands[0])
        target_type = _GETTER_TYPES.get(op, target_type)
        return (
            read(value, target_type)
            if target_type
            else float(value) if type(value) is int else value
        )
    if op in ("||", "&&", "!"):
        truth_values = [evaluate(operand, message) is True for operand in operands]
        return all(truth_values) if op == "&&" else any(truth_values) != (op == "!")
    if op == "==":
        typed_operands = [
            operand
            for operand in operands
            if operand[0] != "key" and operand != ("literal", None)
        ]
        operand_types = [
            (
                type(operand[1])
                if operand[0] == "literal"
                else _GETTER_TYPES.get(operand[0], float)
            )
            for operand in typed_operands
        ]
        left, right = (
            evaluate(operand, message, [*operand_types, None][0])
            for operand in operands
        )
        return (
            type(left) is type(right)
            and left == right
            and not isinstance(left, list | dict)
        )
    left, right = (
        evaluate(operand, message, str if op == "matches" else float)
        for operand in operands
    )
    if op == "matches":
        return type(left) is str and bool(re.fullmatch(right, left, re.ASCII))
    both_numeric = type(left) is type(right) is float
    if op in _COMPARISON_OPERATORS:
        return both_numeric and _COMPARISON_OPERATORS[op](left, right)
    return _ARITHMETIC_OPERATORS[op](left, right) if both_numeric else None


class Script:
    """A parsed rule script. Invalid input raises a generic exception rather than a dedicated parse error."""

    def __init__(self, body):
        tokens = _TOKEN_PATTERN.findall(
            re.sub(r"(?m)^\s*(package|import)\b.*", "", body)
        )
        self._tokens = [
            token for token in tokens if not token.startswith(("//", "/*"))
        ][::-1]
        rules = [self._rule()]
        while self._tokens:
            rules.append(self._rule())
        assert len({name for name, *_ in rules}) == len(rules)
        self._rules = sorted(rules, key=lambda rule: -rule[1].get("salience", 0))

    def _take(self, *expected):
        if matched := self._tokens[: -len(expected) - 1 : -1] == list(expected):
            del self._tokens[-len(expected) :]
        return matched

    def _literal(self):
        token = self._tokens.pop()
        if len(token) > 1 and token[0] == '"':
            return re.sub(r"\\(.)", r"\1", token[1:-1])
        if token in ("true", "false", "null"):
            return {"true": True, "false": False}.get(token)
        return -float(self._tokens.pop()) if token == "-" else float(token)

    def _bracketed(self, parse_item):
        assert self._take("(")
        items = []
        while not self._take(")"):
            assert not items or self._take(",")
            items.append(parse_item())
        return items

    def _operand(self):
        if self._take("!"):
            return "!", self._operand()
        if self._tokens[-1] == "(":
            return self._bracketed(self._expression)[0]
        if self._take("$j", "."):
            assert self._tokens[-1] in (*_GETTER_TYPES, "containsKey")
            return self._tokens.pop(), *self._bracketed(self._literal)
        is_key = self._tokens[-1].isidentifier() and self._tokens[-1] not in (
            "true",
            "false",
            "null",
        )
        return ("key", self._tokens.pop()) if is_key else ("literal", self._literal())

    def _expression(self, level=0):
        if level == len(_PRECEDENCE_LEVELS):
            return self._operand()
        node = self._expression(level + 1)
        while self._tokens[-1] in _PRECEDENCE_LEVELS[level]:
            negated = self._take("not")
            op = self._tokens.pop()
            if op == "in":
                node = "||", *[
                    ("==", node, ("literal", item))
                    for item in self._bracketed(self._literal)
                ]
            else:
                node = op.replace("!=", "=="), node, self._expression(level + 1)
            assert op != "matches" or re.compile(node[2][1])
            node = ("!", node) if negated or op == "!=" else node
        return node

    def _rule(self):
        assert self._take("rule")
        name = self._literal()
        attributes = {}
        actions = []
        while not self._take("when", "$j", ":", "JSONObject"):
            attribute = self._tokens.pop()
            assert attribute in {"salience", "enabled", "no-loop"} - attributes.keys()
            attributes[attribute] = self._literal()
        conditions = self._bracketed(self._expression)
        assert (
            len(conditions) < 2
            and -(2**31) <= attributes.get("salience", 0) < 2**31
            and self._take("then")
        )
        while not self._take("end"):
            _, _, action = (self._tokens.pop() for _ in range(3))
            actions.append((action, *self._bracketed(self._expression)))
            assert (
                self._take(";")
                and len(actions[-1]) == {"halt": 1, "remove": 2, "put": 3}[action]
            )
        return name, attributes, ("&&", *conditions), actions

    def detail(self, message):
        """Run the script on ``message`` and return the last ``alarm_info_detail`` it sets, or None if unset or removed."""
        fields, detail = dict(message), None

        def evaluate_concat(node):
            text = (
                "".join(map(evaluate_concat, node[1:]))
                if node[0] == "+"
                else evaluate(node, fields)
            )
            return "null" if text is None else text

        for _, attributes, condition, actions in self._rules:
            if attributes.get("enabled", True) and evaluate(condition, message):
                for _, (_, key), *value_nodes in (
                    action for action in actions if action != ("halt",)
                ):
                    fields[key] = evaluate_concat(*value_nodes) if value_nodes else None
                    detail = fields[key] if key == "alarm_info_detail" else detail
                if ("halt",) in actions:
                    break
        return detail
