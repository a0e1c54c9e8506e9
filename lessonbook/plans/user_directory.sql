-- All staff users without secrets.
SELECT id, nome, email, role, created_at, updated_at FROM users
