"""Text corpus preparation for language-model training: extraction, filtering, deduplication, mixing and output.

Operators take DataFrames of documents (``doc_id``, ``text``) or pages (``page_id``, ``url``, ``html``).
Unless documented otherwise, null text is treated as empty, each input row produces its own result, and
an output column overwrites any input column of the same name. The rest of tripweave does not depend on this
package.
"""
