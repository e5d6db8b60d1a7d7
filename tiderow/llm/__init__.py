"""Operators that prepare text, chats and embeddings as training data.

Each module holds one operator; :mod:`tiderow.llm.queries` applies them to
whole tables.  Nothing else in the library imports this subpackage.
"""
