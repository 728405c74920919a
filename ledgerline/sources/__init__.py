"""Reading the raw export and rule tables, and writing tables out."""
