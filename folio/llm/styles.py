"""Which elements the style sheets of a page hide from a reader at a screen."""

from __future__ import annotations

import re
from collections.abc import Iterator

_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->", re.S)
# Text up to the next brace outside quotation marks.
_PART = re.compile(r"((?:[^{}\"']++|\"[^\"\n]*+\"|'[^'\n]*+'|[\"'])*+)([{}]|\Z)")
_AT_RULE = re.compile(r"@([\w-]+)(.*)", re.S)
_DECLARED = re.compile(r"\s*(display|visibility)\s*:\s*([\w-]+)", re.I)
_MEDIUM = re.compile(r"(not\s+|only\s+)?([a-z-]+)\Z")
_NAME = re.compile(r"[.#\[]?(?:[\w-]|\\[0-9a-fA-F]{1,6}\s?|\\.)+")
_ATTRIBUTE = re.compile(r"(?<!\\)\[\s*([\w-]*)[^\[\]]*\]")
_ESCAPE = re.compile(r"\\(?:([0-9a-fA-F]{1,6})\s?|(.))")
# A step of a selector ends at white space or a combinator, but not at the space that ends an escape.
_STEP = re.compile(r"(?:\\[0-9a-fA-F]{1,6}\s?|\\.|[^\s>+~\\])+|[>+~]")
# States that no element is in before a reader acts, and parts that are no elements.
_NOT_AT_REST = re.compile(r"::|:(?:hover|focus|active|target|before|after|first-l)", re.I)
# Selectors are looked for among this many elements around one; further in, only showing rules hold.
MAX_AROUND = 1000

NEVER, SOMETIMES, ALWAYS = 0, 1, 2


def on_screen(media: str) -> int:
    """Whether a media query list holds on no screen, on some or on all."""
    held = NEVER
    for query in media.lower().split(","):
        if not (query := query.strip()):
            held = max(held, NEVER if media.strip() else ALWAYS)
        elif m := _MEDIUM.match(query):
            held = max(held, ALWAYS if (m[2] in ("all", "screen")) != (m[1] or "").startswith("not") else NEVER)
        elif not re.match(r"(?:only\s+)?(?:print|speech|aural|braille|embossed|tty|tv|projection|handheld)\b", query):
            held = max(held, SOMETIMES)
    return held


def _at_rule(text: str) -> int:
    """Whether the rules inside an at-rule hold."""
    m = _AT_RULE.match(text)
    name = m[1].lower() if m else ""
    if name == "media":
        return on_screen(m[2])
    return {"layer": ALWAYS, "supports": SOMETIMES, "container": SOMETIMES, "scope": SOMETIMES}.get(name, NEVER)


def declared(text: str) -> dict[str, tuple[bool, bool]]:
    """For display and visibility, where declared: whether the value is important, and whether it hides."""
    found: dict[str, tuple[bool, bool]] = {}
    for part in text.split(";"):
        if m := _DECLARED.match(part):
            name, important = m[1].lower(), "!" in part
            if important or not found.get(name, (False,))[0]:
                found[name] = important, m[2].lower() in (("none",) if name == "display" else ("hidden", "collapse"))
    return found


def names(tag: str, given: dict[str, str]) -> set[str]:
    """What a selector can call an element: its tag, #id, .classes and, as "[name", its attributes."""
    return {tag, "#" + given.get("id", ""), *("." + c for c in given.get("class", "").split()), *("[" + a for a in given)}


def _unescaped(name: str) -> str:
    return _ESCAPE.sub(lambda m: m[2] or chr(min(int(m[1], 16), 0x10FFFF)), name) if "\\" in name else name


def _selectors(text: str) -> Iterator[tuple[list[set[str]], bool, tuple[int, int, int]]]:
    """Each selector of a list: the names of its steps, whether they say all of it, and its weight."""
    listed, depth = [""], 0
    for part in re.split(r"((?<!\\)[(),])", _ATTRIBUTE.sub(r"[\1", text)):
        if part in ("(", ")"):
            depth = max(0, depth + (1 if part == "(" else -1))
        elif not depth and part == ",":
            listed.append("")
        elif not depth:
            listed[-1] += part
    for selector in listed:
        plain = re.sub(r"\\.", "", selector)
        if not plain.strip() and "\\" not in selector or _NOT_AT_REST.search(plain):
            continue
        steps: list[set[str]] = []
        sure, ids, classes, tags = True, 0, 0, 0
        for step in _STEP.findall(selector):
            if step in ("+", "~"):  # the step before is no element around this one
                sure = False
                del steps[-1:]
            elif step == ">":
                sure = False
            else:
                name, *states = re.split(r"(?<!\\):", step)
                sure = sure and not states and not re.search(r"(?<!\\)[&\[]", name)
                found = {_unescaped(n) if n[0] in ".#" else n.lower() for n in _NAME.findall(name)}
                ids += sum(n[0] == "#" for n in found)
                classes += sum(n[0] in ".[" for n in found) + len(states)
                tags += sum(n[0] not in ".#[" for n in found)
                steps.append(found)
        if steps:
            yield steps, sure, (ids, classes, tags)


def _inside(steps: list[set[str]], around: list[tuple[str, dict[str, str]]], unknown: bool) -> bool:
    """True if elements around one match all steps in order; `unknown` if there are too many to tell."""
    if len(around) > MAX_AROUND:
        return unknown
    outwards = (names(*e) for e in around)
    return all(any(step <= found for found in outwards) for step in reversed(steps))


class Styles:
    """The rules of a page's style sheets that hide elements or show them again."""

    def __init__(self) -> None:
        self.rules: dict[str, list[tuple]] = {}  # by one name of the elements they are for
        self.hiding: set[str] = set()  # the names that hiding rules stand under
        self.count = 0

    def add(self, css: str, media: str = "") -> None:
        """Add a style sheet. What can't be told from tags, ids and classes, or holds on some screens
        only, can show elements but never hide them."""
        blocks = [("", False, on_screen(media))]  # selectors, whether nested in another rule, when it holds
        for text, brace in _PART.findall(_COMMENT.sub(" ", css)):
            selectors, nested, held = blocks[-1]
            body, _, opening = text.rpartition(";") if brace == "{" else (text, "", "")
            if selectors and held and body:
                self._declare(selectors, nested, held, body)
            opening = opening.strip()
            if brace == "}":
                del blocks[max(1, len(blocks) - 1):]
            elif opening.startswith("@"):
                blocks.append((selectors, nested, min(held, _at_rule(opening))))
            elif brace:
                blocks.append((opening, bool(selectors), held))

    def _declare(self, selectors: str, nested: bool, held: int, body: str) -> None:
        if found := declared(body):
            for steps, sure, weight in _selectors(selectors):
                for name, (important, hides) in found.items():
                    if hides and (nested or not sure or held < ALWAYS):
                        continue
                    self.count += 1
                    # A nested rule weighs more than is written in it: the rule around it counts too.
                    rank = (important, (weight[0] + nested, *weight[1:]), self.count)
                    key = min(steps[-1], default="*")
                    self.rules.setdefault(key, []).append((name, rank, hides, steps))
                    if hides:
                        self.hiding.add(key)

    def hidden(self, own: set[str], around: list[tuple[str, dict[str, str]]], style: str) -> dict[str, bool]:
        """For display and visibility, where set: whether the value that wins hides the element.

        `own` are the element's names, `around` the tags and attributes of the elements around it, from
        the inside out; `style` is the element's own style.
        """
        best = {name: ((important, (1 << 30,), 0), hides) for name, (important, hides) in declared(style).items()}
        for key in (*own, "*"):
            for name, rank, hides, steps in self.rules.get(key, ()):
                if (name not in best or rank > best[name][0]) and steps[-1] <= own and (
                    len(steps) == 1 or _inside(steps[:-1], around, not hides)
                ):
                    best[name] = rank, hides
        return {name: hides for name, (_, hides) in best.items()}
