"""A web page as a tree of blocks, and the matching of two such trees.

Elements that lay out text (paragraphs, lists, sections) are nodes; those that
only mark it up (links, emphasis) are not. Neighbours of equal shape count as
one node, so that a list of ten links matches a list of three. A shape is
written as text, ``body(nav(ul(li)) article(h1 p))``, its nodes numbered in the
order in which they stand there.
"""

import html
import re
from dataclasses import dataclass
from functools import lru_cache

# Elements that begin a new line of text.
BLOCKS = set("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul""".split())
# Elements whose content is not text to read.
HIDDEN = set("script style title textarea noscript template iframe select button object svg math audio video canvas".split())
# Elements without content.
EMPTY = {"hr"}
# A start tag ends these open elements, if no element of the second set lies between.
ENDS = {**{name: ({"p"}, {"td", "th", "caption"}) for name in BLOCKS - {"body", "caption", "tbody", "td", "tfoot", "th", "thead", "tr"}},
        "li": ({"li"}, {"ul", "ol", "menu"}), "dd": ({"dd", "dt"}, {"dl"}), "dt": ({"dd", "dt"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
# What surrounds an article, by element, by role, and by the words in an element's class or id.
AROUND = set("nav aside footer form menu dialog search".split())
AROUND_ROLES = set("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar toolbar".split())
AROUND_WORDS = set("""ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent cookie
cookies disqus footer menu modal nav navbar navigation newsletter notice notices popup promo promoted related share sharing sidebar
social sponsor sponsored subscribe toolbar widget widgets""".split())
# Deeper elements count as part of the one at this depth.
DEEPEST = 200

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^'">]++|"[^"]*+"|'[^']*+')*+(?=>)|[^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORDS = re.compile(r"[a-z]+")


@dataclass
class Page:
    """``blocks`` are the page's texts in order, each with the number of its
    node in ``shape`` and whether it lies around the article rather than in it."""

    shape: str
    blocks: list[tuple[int, str, bool]]


def _described(attributes: str) -> tuple[list[str], bool]:
    """The words of an element's class and id, and whether it lies around an article."""
    words, around = [], False
    for kind, *values in _NAMES.findall(attributes) if "=" in attributes else ():
        found = _WORDS.findall("".join(values).lower())
        around = around or not (AROUND_ROLES if kind.lower() == "role" else AROUND_WORDS).isdisjoint(found)
        words += found if kind.lower() != "role" else []
    return words, around


class _Tree:
    """Nodes in the order of their start tags, with texts; ``open`` holds the
    nodes that are not closed yet."""

    def __init__(self):
        self.names, self.labels, self.parents = ["body"], ["body"], [-1]
        self.around, self.article = [False], [False]
        self.texts: list[tuple[int, str]] = []
        self.open, self._parts = [0], []

    def add_text(self, text: str) -> None:
        self._parts.append(text)

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.texts.append((self.open[-1], text))
        self._parts.clear()

    def close(self, names: set[str], within: set[str] = frozenset()) -> None:
        """Close the innermost open element of these names and all inside it."""
        for at in range(len(self.open) - 1, 0, -1):
            name = self.names[self.open[at]]
            if name in names:
                del self.open[at:]
            if name in names or name in within:
                return

    def start(self, name: str, attributes: str) -> None:
        if name in ENDS:
            self.close(*ENDS[name])
        if len(self.open) > DEEPEST:
            return
        parent = self.open[-1]
        words, around = _described(attributes)
        # Reader comments are articles within the article; its own header is part of it.
        inside = self.article[parent]
        around |= name in AROUND or (name == "article" and inside) or (name == "header" and not inside)
        self.open.append(len(self.names))
        self.names.append(name)
        self.labels.append(".".join([name, *words]))
        self.parents.append(parent)
        self.around.append(around or self.around[parent])
        self.article.append(inside or (name in ("article", "main") and not self.around[-1]))


def _read(text: str) -> _Tree:
    tree, at = _Tree(), 0
    while at < len(text):
        tag = _TAG.search(text, at)
        plain = text[at:tag.start() if tag else len(text)]
        if plain:
            tree.add_text(html.unescape(plain))
        if not tag:
            break
        at, name = tag.end(), (tag[2] or "").lower()
        if name in HIDDEN and not tag[1]:
            end = re.compile(f"</{name}[^>]*>?", re.I).search(text, at)
            at = end.end() if end else len(text)
        elif name == "br":
            tree.add_text(" ")
        elif name in BLOCKS:
            tree.end_block()
            if tag[1]:
                tree.close({name})
            elif name not in EMPTY | {"body"}:
                tree.start(name, tag[3])
    tree.end_block()
    return tree


def read_page(text: str) -> Page:
    """Outline a page. Broken markup is read as browsers do: unclosed elements
    end with their parent, and a tag cut off at the end of the page is no text.
    If the page has an article, everything outside it lies around it."""
    tree = _read(text)
    children: list[list[int]] = [[] for _ in tree.names]
    for node, parent in enumerate(tree.parents[1:], 1):
        children[parent].append(node)
    shapes = list(tree.labels)
    for node in range(len(shapes) - 1, -1, -1):
        inner = [shapes[c] for c in children[node]]
        if inner:
            different = [s for k, s in enumerate(inner) if not k or s != inner[k - 1]]
            shapes[node] = f"{shapes[node]}({' '.join(different)})"
    numbers, run, known = [0] * len(shapes), [0] * len(shapes), {}
    for parent, inner in enumerate(children):
        for k, node in enumerate(inner):
            run[node] = run[inner[k - 1]] + (shapes[node] != shapes[inner[k - 1]]) if k else 0
    for node in range(1, len(shapes)):
        place = numbers[tree.parents[node]], run[node]
        numbers[node] = known.setdefault(place, len(known) + 1)
    whole = not any(tree.article)
    return Page(shapes[0], [(numbers[n], text, tree.around[n] or not (whole or tree.article[n])) for n, text in tree.texts])


@lru_cache(4096)
def _parsed(shape: str) -> tuple:
    """``(label, number, children)`` of a shape's root."""
    stack, number = [("", -1, [])], 0
    for token in re.findall(r"[^\s()]+|\)|\(", shape):
        if token == "(":
            stack.append(stack[-1][2][-1])
        elif token == ")":
            stack.pop()
        else:
            stack[-1][2].append((token, number, []))
            number += 1
    return stack[0][2][0]


def _match(a: tuple, b: tuple) -> tuple[int, list[tuple[int, int]]]:
    """The largest matching of two trees that keeps parents and order: its size and pairs."""
    if a[0] != b[0]:
        return 0, []
    left, right = a[2], b[2]
    # best[i][j]: the size of the matching of the first i and j children.
    best, found = [[0] * (len(right) + 1) for _ in range(len(left) + 1)], {}
    for i, x in enumerate(left, 1):
        for j, y in enumerate(right, 1):
            size = 0
            if x[0] == y[0]:
                size, found[i, j] = _match(x, y)
            best[i][j] = max(best[i - 1][j], best[i][j - 1], best[i - 1][j - 1] + size)
    pairs, i, j = [(a[1], b[1])], len(left), len(right)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            pairs += found[i, j]
            i, j = i - 1, j - 1
    return best[-1][-1] + 1, pairs


@lru_cache(4096)
def match_shapes(page: str, wrapper: str) -> dict[int, int]:
    """For the nodes of one shape, their counterparts in another, by simple tree matching."""
    if page == wrapper:
        return {n: n for n in range(page.count("(") + page.count(" ") + 1)}
    return dict(_match(_parsed(page), _parsed(wrapper))[1])
