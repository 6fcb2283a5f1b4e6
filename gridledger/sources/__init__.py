"""Sources: delivered report lines, delimited and workbook files, crawled pages."""
