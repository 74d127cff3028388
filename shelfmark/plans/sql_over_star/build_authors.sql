-- Author dimension: one author per folded name, first spelling, ids by name.
SELECT author_id, author_name FROM authors
