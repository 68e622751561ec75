"""Text preprocessing operators for language model training. Nothing else in the library depends on them.

Unless documented otherwise, each operator takes a DataFrame with an integer `doc_id` and a string `text`. Other
columns may have any name; they are ignored, or passed through by operators that return documents.
"""
