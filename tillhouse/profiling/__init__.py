"""Profile source data as strings before loading. Duplicates are counted; the only coercion is empty string to null."""
