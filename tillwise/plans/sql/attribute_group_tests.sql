-- uses: group_tests
SELECT * FROM group_tests WHERE group_column <> 'segment'
