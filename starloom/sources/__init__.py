"""Reading and writing: table folders, bronze landing and raw loads, the task lookup, the calendar,
and stored tables that are replaced by committed versions or appended to."""
