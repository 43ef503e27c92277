-- All departments but the archive.
SELECT * FROM departments WHERE id <> '000000188'
