-- Booktitle to canonical conference title.
SELECT a.booktitle, c.conference_title FROM c_alias a JOIN conferences c USING (k)
