-- uses: dense_panel
SELECT * FROM dense_panel WHERE topics = 'Guidance | Outlook'
