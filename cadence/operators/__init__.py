"""DataFrame operators (``DataFrame -> DataFrame``) that the table builders compose."""
