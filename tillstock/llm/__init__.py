"""Text preprocessing for language-model training: filtering, deduplication, scoring and packing.

The subpackage is optional, and nothing else in the library imports it. See ``README.md`` in this
folder for the operators, and :mod:`tillstock.llm.documents` for their shared input requirements.
"""
