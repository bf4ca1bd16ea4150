-- uses: reconcile_users
SELECT name AS username FROM reconcile_users WHERE is_valid
