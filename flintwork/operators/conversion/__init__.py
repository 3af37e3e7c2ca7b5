"""Batch conversion of requests into code using a language model.

A *library* is a directory of source files whose marked sections, called *snippets*, make up its *catalog*. For each
request, the model first *selects* snippets from the names in the catalog. It is then prompted with the selected
snippets' bodies and *generates* code, which is streamed in chunks and cleaned. A *run* is the message log of one
conversion.
"""
