-- However the tables came to their present rows, the stream ends where a fresh merge does.
SELECT * FROM merge_pricing
