"""Boilerplate hints derived from HTML markup. The style tree decides whether to override them."""

from __future__ import annotations

import re
from collections.abc import Iterable
from enum import IntEnum


class Hint(IntEnum):
    """Boilerplate categories, ordered from the easiest to override to the hardest."""

    NONE = 0
    FIXED = 1  # Name suggests content identical on every page; high entropy can override this
    CHANGING = 2  # Name suggests boilerplate that varies across pages as much as the main content
    LANDMARK = 3  # Tag or role that HTML defines as outside the main content
    UNSEEN = 4  # Hidden element or UI control


# Tags and ARIA roles.
LANDMARK_TAGS = frozenset("aside footer form header menu nav search".split())
NON_CONTENT_TAGS = frozenset("button dialog select svg template".split())
_LANDMARK_ROLES = frozenset(
    "banner complementary contentinfo dialog navigation search".split()
)
# Keywords in class names and IDs: static boilerplate, dynamic boilerplate and neutral layout terms.
_STATIC_BOILERPLATE_WORDS = frozenset(
    """banner breadcrumb breadcrumbs consent cookie cookies footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup share sharing social subscribe""".split()
)
_DYNAMIC_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement adverts comment comments disqus promo recommended
    related replies reply sidebar sponsor sponsored teaser teasers trending""".split()
)
_LAYOUT_WORDS = frozenset(
    """area article articles bar block body bottom box button buttons container content div entry
    form gpt icons inline inner item items left link links list main media page panel post posts
    primary reader right section signup site slot stories text thread top unit user widget wrap
    wrapper""".split()
)
# CSS class namespace prefixes: component, layout, object, utility and JavaScript hook.
_NAMESPACE_PREFIX_PATTERN = re.compile("^(?:[clou]|js)-")
# Captions of ads and comment sections, in several languages.
ADVERT_CAPTION_PATTERN = re.compile(
    r"\W*+(?:ads?|advert(?:isement)?s?|sponsored(?: content| links?)?"
    r"|anzeige|pubblicità|publicidade?|publicité)\W*+",
    re.IGNORECASE,
)
COMMENTS_CAPTION_PATTERN = re.compile(
    r"[\W\d]*+(?:(?:reader |user )?comments?|replies"
    r"|coment[aá]rios?|commentaires?|commenti|kommentare?)[\W\d]*+",
    re.IGNORECASE,
)


def get_boilerplate_hint(
    tag: str, names: Iterable[str], role: str, hidden: bool
) -> Hint:
    """Return the strongest hint from an element's tag, classes, ID, role and visibility."""
    if hidden or tag in NON_CONTENT_TAGS:
        return Hint.UNSEEN
    if tag in LANDMARK_TAGS or role in _LANDMARK_ROLES:
        return Hint.LANDMARK
    return max(map(hint_of_name, names), default=Hint.NONE)


def hint_of_name(name: str) -> Hint:
    """Return the boilerplate hint for a class name or ID.

    Every word other than layout terms must be a boilerplate keyword, so ``share-buttons`` produces
    a hint but ``share-price`` does not.
    """
    tokens = re.findall("[A-Z]*[a-z]+|[A-Z]+", _NAMESPACE_PREFIX_PATTERN.sub("", name))
    words = set(map(str.lower, tokens)) - _LAYOUT_WORDS
    if not words or not words <= _STATIC_BOILERPLATE_WORDS | _DYNAMIC_BOILERPLATE_WORDS:
        return Hint.NONE
    return Hint.CHANGING if words & _DYNAMIC_BOILERPLATE_WORDS else Hint.FIXED
