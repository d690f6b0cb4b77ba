"""Synthetic labelled pages in common layouts, used to bootstrap a content model before real
labelled data is available.

The markup covers semantic HTML, containers with descriptive class names and generic containers.
The text is filler, since the model only uses a text's length and how it ends.
"""

from random import Random

from casemart.llm.dom import HINTS, LABEL_ATTRIBUTE

_MAIN = f' {LABEL_ATTRIBUTE}="yes"'
_NOT_MAIN = f' {LABEL_ATTRIBUTE}="no"'

# Semantic HTML tag for each page section.
_SEMANTIC_TAGS = {
    "article": "article",
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}

# Paragraph templates and their sampling weights.
_PARAGRAPHS = {
    "<p>{}</p>": 15,
    "<div>{}</div>": 3,
    "<div><p>{}</p></div>": 1,
    " {}<br><br>": 1,
}


def generate_synthetic_pages(count: int, seed: int = 0) -> list[str]:
    """Generate ``count`` HTML pages. The output is deterministic for a given seed."""
    rng = Random(seed)
    return [_SiteTemplate(rng).page() for _ in range(count)]


class _SiteTemplate:
    """Page generator with the randomly sampled markup conventions of a single site."""

    def __init__(self, rng: Random):
        self._random = rng
        self._semantic, self._named = rng.choice(
            [(0.9, 0.6), (0.9, 1), (0.1, 0.9), (0, 0.1)]
        )
        self._in_table = self._semantic < 0.5 and self._chance(0.25)
        self._paragraph_form = self._pick(_PARAGRAPHS)

    def page(self) -> str:
        """Generate a complete HTML page."""
        top = self._some(0.7, self._header, self._menu)
        top += self._some(0.3, self._notice, self._advert)
        extras = self._some(
            0.4, self._related, self._advert, self._comments, self._form
        )
        main_column = (
            self._some(0.2, self._menu, self._advert) + self._article() + extras
        )
        if self._chance(0.6) and not self._in_table:
            tag = "main" if self._chance(self._semantic) else "div"
            main_column = f"<{tag}{self._name('article')}>{main_column}</{tag}>"
        columns = [main_column, self._some(0.6, self._sidebar)]
        self._random.shuffle(columns)
        bottom = self._some(0.9, self._footer) + self._some(0.2, self._notice)

        body = top + "".join(columns) + bottom
        if self._in_table:
            body = f"<table><tr><td>{top}<tr><td>{'<td>'.join(columns)}<tr><td>{bottom}</table>"
        elif self._chance(0.5):
            class_attr = self._name(self._random.choice(["article", "sidebar"]))
            body = f"{top}<div{class_attr}>{''.join(columns)}</div>{bottom}"
        wrapper = self._pick({"body": 12, "div": 7, "form": 1})
        return f"<html><{wrapper}>{body}</{wrapper}></html>"

    def _article(self) -> str:
        level = self._pick({1: 8, 2: 1})
        title = (
            f"<h{level}{_MAIN}>{self._words(2, 14)}</h{level}>"
            if self._chance(0.92)
            else ""
        )
        count = self._random.choice([1, 1, 2, 3, 5, 8, 14])
        blocks = [
            self._paragraph(25, 150),
            *(self._article_block() for _ in range(count - 1)),
        ]
        self._random.shuffle(blocks)
        if self._chance(0.06 * self._semantic):
            blocks = [self._paragraph(1, 8)]

        layout = self._pick(
            {"flat": 10, "body": 6, "sections": 4, "title apart": 2, "loose": 2}
        )
        body = "".join(blocks)
        if layout == "loose":
            return f"<span{_MAIN}>{title}{body}</span>"
        if layout == "title apart":
            return title + self._part("article", body, _MAIN)
        if layout == "body":
            body = f"<div{self._name('article')}>{body}</div>"
        elif layout == "sections":
            sections = ("".join(blocks[i : i + 3]) for i in range(0, len(blocks), 3))
            body = "".join(f"<section>{section}</section>" for section in sections)
        if self._chance(0.25):
            title = self._part(
                "header", title + self._some(0.3, self._paragraph), _MAIN
            )
        extras = self._some(0.15, self._menu, self._related)
        if self._named > 0.5 and not self._in_table:
            extras += self._some(0.15, self._comments, self._footer)
        return self._part("article", title + body + extras, _MAIN)

    def _article_block(self) -> str:
        def render_items(tag: str, max_words: int) -> str:
            count = self._random.randint(2, 5)
            return "".join(
                f"<{tag}>{self._prose(1, max_words)}</{tag}>" for _ in range(count)
            )

        choices = {
            self._paragraph: 16,
            lambda: self._paragraph(1, 6): 4,
            lambda: f"<h2>{self._words(1, 8)}</h2>": 3,
            lambda: f"<ul>{render_items('li', 20)}</ul>": 2,
            lambda: f"<table><tr>{render_items('td', 3)}<tr>{render_items('td', 8)}</table>": 1,
            lambda: f"<blockquote>{self._paragraph()}</blockquote>": 1,
            lambda: f"<figure><figcaption>{self._prose(3, 20)}</figcaption></figure>": 1,
            lambda: f" {self._prose(5, 80)}<br>": 1,
            lambda: self._part("advert", self._blurb(), always_named=True): 2,
            lambda: self._part("sidebar", self._blurb(), always_named=True): 1,
            lambda: self._part("notice", self._blurb(), always_named=True): 1,
            self._form: 1,
            self._related: 1,
        }
        return self._pick(choices)()

    def _menu(self) -> str:
        return self._part("menu", self._links(3))

    def _header(self) -> str:
        title = self._random.choice(
            ["<h1><a href=/>{}</a></h1>", "<div>{}</div>", "<h1>{}</h1>"]
        )
        extras = self._some(0.5, lambda: self._paragraph(3, 12), self._menu)
        return self._part("header", title.format(self._words(1, 3)) + extras)

    def _footer(self) -> str:
        return self._part("footer", self._some(0.5, self._menu) + self._blurb())

    def _sidebar(self) -> str:
        widgets = self._some(0.6, self._related, self._blurb, self._advert, self._form)
        return self._part("sidebar", widgets or self._blurb())

    def _related(self) -> str:
        heading = f"<h3>{self._words(1, 3)}</h3>" if self._chance(0.6) else ""
        teaser = "<{0}><h3><a href=/>{1}</a></h3>{2}</{0}>"
        tag = "article" if self._chance(self._semantic / 3) else "div"
        teasers = (
            teaser.format(tag, self._words(3, 9), self._paragraph(5, 25))
            for _ in range(3)
        )
        body = "".join(teasers) if self._chance(0.25) else self._links(9)
        return self._part("sidebar", heading + body)

    def _notice(self) -> str:
        action_template = self._random.choice(
            ["", "<button>{}</button>", "<a href=/>{}</a>"]
        )
        return self._part(
            "notice", self._blurb() + action_template.format(self._words(1, 2))
        )

    def _advert(self) -> str:
        template = self._random.choice(["{}", "<a href=/>{}</a>"])
        return self._part("advert", template.format(self._blurb()))

    def _form(self) -> str:
        fields = f"<label>{self._words(1, 3)}</label><input><button>{self._words(1, 2)}</button>"
        return self._part(
            "form", self._some(0.6, self._blurb) + fields, always_named=True
        )

    def _comments(self) -> str:
        tag = self._random.choice(
            ["div", "li", "article" if self._semantic > 0.5 else "div"]
        )
        author_template = self._random.choice(
            ["<div><a href=/>{}</a></div>", "<b>{}</b>", "<h4>{}</h4>", ""]
        )
        comments = (
            f"<{tag}{self._name('comment')}>{author_template.format(self._words(1, 4))}"
            f"{self._paragraph(3, 90)}</{tag}>"
            for _ in range(self._random.randint(1, 7))
        )
        heading = f"<h2>{self._words(1, 2)}</h2>" if self._chance(0.7) else ""
        return self._part("comment", heading + "".join(comments))

    def _part(
        self,
        hint: str,
        content: str,
        label: str = _NOT_MAIN,
        *,
        always_named: bool = False,
    ) -> str:
        tag = _SEMANTIC_TAGS.get(hint, "div") if self._chance(self._semantic) else "div"
        if self._in_table and hint in ("article", "footer") and not always_named:
            tag = "td"
        return f"<{tag}{self._name(hint, always_named)}{label}>{content}</{tag}>"

    def _name(self, hint: str, always_named: bool = False) -> str:
        has_class = always_named or self._chance(self._named)
        return (
            f' class="{self._random.choice(HINTS[hint].split())}"' if has_class else ""
        )

    def _links(self, max_words: int) -> str:
        count = self._random.randint(2, 7)
        links = [f"<a href=/>{self._words(1, max_words)}</a>" for _ in range(count)]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.7)
            else " | ".join(links)
        )

    def _blurb(self) -> str:
        return self._random.choice([self._prose, self._paragraph])(
            2, self._random.choice([15, 70])
        )

    def _paragraph(self, min_words: int = 8, max_words: int = 120) -> str:
        return self._paragraph_form.format(self._prose(min_words, max_words))

    def _prose(self, min_words: int, max_words: int) -> str:
        link = (
            f" <a href=/>{self._words(1, 4)}</a>"
            if max_words > 10 and self._chance(0.2)
            else ""
        )
        return (
            self._words(min_words, max_words)
            + link
            + ("." if self._chance(0.75) else "")
        )

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(["lorem"] * self._random.randint(min_words, max_words))

    def _some(self, probability: float, *renderers) -> str:
        return "".join(render() for render in renderers if self._chance(probability))

    def _pick(self, weights: dict):
        return self._random.choices(list(weights), list(weights.values()))[0]

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
