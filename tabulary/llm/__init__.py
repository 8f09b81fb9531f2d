"""Operators that prepare a text corpus for language-model training.

Each takes a DataFrame with ``doc_id`` and ``text``. The quality rules also need a host column, and
the manifest needs ``source`` and the columns it covers. All operators follow these conventions:

* Texts are never truncated, and null text is treated as empty.
* A document is identified by its ``doc_id`` and text together. Ids may be null or duplicated.
* Columns that an operator does not reference are ignored, regardless of their names.
* Empty input produces an empty result with the usual schema.
"""

from tabulary.runtime import pickle_module_by_value

pickle_module_by_value(__name__)
