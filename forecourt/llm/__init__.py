"""Operators that prepare text for training language models.

Nothing else in the library depends on this package. Unless documented otherwise, documents are
rows with ``doc_id`` and ``text``, null text is treated as empty, other columns pass through, and
output columns overwrite input columns of the same name.
"""

from forecourt.session import ship_with_tasks

ship_with_tasks(__name__)
