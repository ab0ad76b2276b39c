"""Sources: landed record lines, checkpoint logs and stored objects as DataFrames."""
