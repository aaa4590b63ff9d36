"""Text corpus preprocessing for language model training: filtering, deduplication, counting and packing.

A *document* is a row with a `doc_id` (long) and a `text`. Unless documented otherwise, all operators
in this package handle edge cases the same way:

- Null text is treated as empty, and long text is never truncated.
- Rows with a null id are dropped. Rows are deduplicated by id, keeping the maximum `text` value.
- Other columns are never read, so their names and null values have no effect.
- Empty input produces an empty result with the usual schema.

The rest of the library does not depend on this package.
"""
