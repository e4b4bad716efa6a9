"""Reading and writing tables: landing uploads, CSV exports and spreadsheet workbooks."""
