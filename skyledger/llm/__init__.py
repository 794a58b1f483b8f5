"""Text preprocessing for language-model training: filtering, deduplication, scoring and encoding.

A *document* is a row with an integer ``doc_id`` and a ``text``. Ids should be unique, but no
operator relies on that. A *word* is a run of characters other than ASCII whitespace. Nothing else
in the library depends on this subpackage.
"""

from skyledger.shipping import register_pickle_by_value

register_pickle_by_value(__name__)
